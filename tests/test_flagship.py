from pvcube.plans import cube, job_sql

from compare import assert_same


def test_mean_dswrf_timeline_matches_sql(spark, small_folder):
    df = cube.mean_dswrf_timeline(spark, small_folder)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["timestamp_ntz", "int", "timestamp_ntz", "double"]
    assert_same(df, small_folder, job_sql("mean_dswrf_timeline"), ordered=True)
