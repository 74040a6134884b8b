WITH previous AS @include(listed_checkpoint), run AS (SELECT '2024-11' AS run_month)
SELECT * FROM @include(checkpoint_after_month)
