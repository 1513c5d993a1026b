from brookmill.llm.frames import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    configure_arrow_batch_size,
)


def test_default_batch_size_is_applied_only_when_unset(spark, configure):
    configure(BATCH_BYTES_SETTING, 1_000)
    configure_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "1000"
    spark.conf.unset(BATCH_BYTES_SETTING)
    configure_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == str(BATCH_BYTES)
