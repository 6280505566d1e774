from txlake.session import publish, published, scratch_dir


def test_a_version_that_was_not_finished_leaves_the_previous_one(spark):
    folder = scratch_dir(spark, "test-publish") + "/_current"
    assert published(spark, folder) is None
    publish(spark.createDataFrame([(1,)], "n int"), folder)
    spark.createDataFrame([(2,)], "n int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/00000002")
    assert published(spark, folder).first()["n"] == 1
    publish(spark.createDataFrame([(3,)], "n int"), folder)
    assert published(spark, folder).first()["n"] == 3
