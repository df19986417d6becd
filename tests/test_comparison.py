from kinfold.operators import comparison


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(comparison, "ROWS_PER_TASK", 300)
    for size, n_partitions in ((600, 6), (1200, 12)):
        solutions_expr = (
            "stack(2, 'a', id div 2, 'b', id div 4) AS (file_name, cluster_id)"
        )
        comparison_df = comparison.compare_solutions(
            spark.range(size).selectExpr("id", solutions_expr)
        )
        assert comparison_df.collect() == [("a", "b", size, size // 2, 0, size, 1 / 3)]
        plan = comparison_df._jdf.queryExecution().executedPlan().toString()
        assert f", {n_partitions}), REPARTITION_BY_NUM" in plan
