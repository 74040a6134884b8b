"""Tests that the CLI writes a job's output."""

import pyarrow as pa

from claimdesk.llm.__main__ import main
from tests.llm.corpus import write_table
from tests.tables import read_rows


def test_cli_writes_job_output(spark, tmp_path):
    schema = {
        "conv_id": pa.int32(),
        "turn": pa.int32(),
        "role": pa.string(),
        "text": pa.string(),
    }
    # Synthetic conversation.
    write_table(tmp_path, "conversations", schema, [(7, 0, "assistant", "hello")])
    main(["chat_formatting", str(tmp_path), str(tmp_path / "chats.parquet")])
    (output_row,) = read_rows(tmp_path, "chats")
    assert output_row["formatted"] == "<|im_start|>assistant\nhello<|im_end|>\n"
    assert output_row["loss_spans"] == [{"start": 22, "length": 5}]
