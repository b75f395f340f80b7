from ledgerhound.distributed.loops import create_iteration_session


def test_iteration_sessions_reuse_codegen_cache(spark):
    codegen_metrics = spark._jvm.org.apache.spark.metrics.source.CodegenMetrics
    compilation_counts = []
    for _ in range(2):
        df = create_iteration_session(spark, 2).range(10).selectExpr("id % 2 AS parity")
        assert sorted(df.groupBy("parity").count().collect()) == [(0, 5), (1, 5)]
        compilation_counts.append(codegen_metrics.METRIC_COMPILATION_TIME().getCount())
    assert compilation_counts[1] == compilation_counts[0]
