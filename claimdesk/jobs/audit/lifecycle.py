"""Tracks claims, findings and exceptions across departments and months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from claimdesk.functions.numbers import money, total
from claimdesk.functions.text import is_true
from claimdesk.jobs.intake.checks import notice_rule, reserve_rule
from claimdesk.jobs.objections.checks import refused_too_early
from claimdesk.jobs.payments.checks import LIMITATION_YEARS
from claimdesk.layout import RECORD_KEY
from claimdesk.operators import conditions as cell
from claimdesk.operators.combine import union_by_name, union_with_labels
from claimdesk.sources.tables import read_tables


def claim_lifecycle_reconcile(
    spark: SparkSession, input_dir: str, *, book: str = "intake_2023_12"
) -> DataFrame:
    """Derives each claim's status, such as unregistered or overpaid, from intake, payments and objections.

    A claim missing from this year's register counts as registered if it is in the archived snapshot ``book``.
    """
    intake, archive, payments, objections = read_tables(
        spark,
        input_dir,
        "claim_intake",
        "claim_archive",
        "claim_payments",
        "claim_objections",
    )
    rows = union_with_labels(
        "desk",
        intake=intake.select("claim_no", money("reserve").alias("money")),
        archive=archive.filter(col("book") == book).select(
            "claim_no", money("reserve").alias("money")
        ),
        payments=payments.select("claim_no", money("amount").alias("money")),
        objections=objections.select("claim_no"),
    )

    def count_rows(source: str) -> Column:
        return count_if(col("desk") == source)

    def sum_amounts(source: str) -> Column:
        return total(when(col("desk") == source, col("money")))

    in_register = count_rows("intake") > 0
    claims = (
        rows.filter(col("claim_no").isNotNull())
        .groupBy("claim_no")
        .agg(
            when(in_register, count_rows("intake"))
            .otherwise(count_rows("archive"))
            .alias("registered_rows"),
            count_rows("payments").alias("payment_rows"),
            count_rows("objections").alias("objection_rows"),
            when(in_register, sum_amounts("intake"))
            .otherwise(sum_amounts("archive"))
            .alias("reserved"),
            sum_amounts("payments").alias("paid"),
        )
    )
    is_paid = col("payment_rows") > 0
    is_objected = col("objection_rows") > 0
    status = (
        when(col("registered_rows") == 0, "unregistered")
        .when(is_paid & is_objected, "paid_and_objected")
        .when(is_paid & (col("paid") > col("reserved")), "overpaid")
        .when(is_paid, "paid")
        .when(is_objected, "objected")
        .otherwise("open")
    )
    return claims.withColumn("status", status)


def findings_carryover(
    spark: SparkSession, input_dir: str, *, book: str = "intake_2024_11"
) -> DataFrame:
    """Classifies date and reserve violations as new, open, fixed or gone relative to the snapshot ``book``."""
    intake, archive = read_tables(spark, input_dir, "claim_intake", "claim_archive")
    rules = {rule.name: rule.passes for rule in (notice_rule(), reserve_rule())}

    def flag_violations(df: DataFrame) -> DataFrame:
        violation_flags = (
            (~is_true(passes)).alias(rule) for rule, passes in rules.items()
        )
        return df.dropna(subset=list(RECORD_KEY)).select(*RECORD_KEY, *violation_flags)

    def count_failures(rule: str, side: str) -> Column:
        return count_if(col(rule) & (col("side") == side)).alias(f"failing_{side}")

    counts = (
        struct(
            lit(rule).alias("rule"),
            count_failures(rule, "before"),
            count_failures(rule, "now"),
        )
        for rule in rules
    )
    records = (
        union_with_labels(
            "side",
            now=flag_violations(intake),
            before=flag_violations(archive.filter(col("book") == book)),
        )
        .groupBy(*RECORD_KEY)
        .agg(
            bool_or(col("side") == "now").alias("still_there"),
            array(*counts).alias("counts"),
        )
    )
    failed_before = col("failing_before") > 0
    fails_now = col("failing_now") > 0
    status = (
        when(failed_before & fails_now, "open")
        .when(fails_now, "new")
        .when(col("still_there"), "fixed")
        .otherwise("gone")
    )
    per_rule = records.select(*RECORD_KEY, "still_there", inline("counts"))
    return (
        per_rule.filter(failed_before | fails_now)
        .withColumn("status", status)
        .drop("still_there")
    )


def exception_usage_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classifies each approved exception as ``used``, ``unneeded`` or ``unknown`` (no matching case)."""
    rule_lists, payments, objections = read_tables(
        spark, input_dir, "rule_lists", "claim_payments", "claim_objections"
    )
    payment_violations = {
        "x_ident": cell.empty("payment_ident"),
        "x_overdue": ~cell.at_most_years(
            "notice_date", "finance_date", years=LIMITATION_YEARS
        ),
    }
    objection_violations = {"x_prescription": is_true(refused_too_early())}
    list_names = [*payment_violations, *objection_violations]

    def flag_cases(df: DataFrame, violations: dict[str, Column]) -> DataFrame:
        return df.select(
            col("case_no").alias("entry"),
            *(flag.alias(name) for name, flag in violations.items()),
        )

    def aggregate_usage(list_name: str) -> Column:
        return struct(
            lit(list_name).alias("list_name"),
            col("entry"),
            count_if(col("list_name") == list_name).alias("times_listed"),
            count(list_name).alias("matching_rows"),
            count_if(list_name).alias("excused_rows"),
        )

    exceptions = rule_lists.filter(col("list_name").isin(list_names)).select(
        "list_name", "entry"
    )
    audited = (
        union_by_name(
            exceptions,
            flag_cases(payments, payment_violations),
            flag_cases(objections, objection_violations),
        )
        .filter(col("entry").isNotNull())
        .groupBy("entry")
        .agg(array(*map(aggregate_usage, list_names)).alias("usage"))
        .select(inline("usage"))
        .filter(col("times_listed") > 0)
    )
    status = (
        when(col("excused_rows") > 0, "used")
        .when(col("matching_rows") > 0, "unneeded")
        .otherwise("unknown")
    )
    return audited.withColumn("status", status)
