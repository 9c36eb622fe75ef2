from roomscope.sources.tables import read_calendar_tsv, read_neighborhoods_tsv
from roomscope.streaming.results import read_latest_result


def test_a_short_first_line_costs_no_later_field(spark, tmp_path):
    (tmp_path / "map.tsv").write_text("1\n2\tElm Park\n")
    (tmp_path / "days.tsv").write_text("1\t2017-04-03\tf\n2\t2017-04-03\tt\t$80.00\n")
    assert sorted(map(tuple, read_neighborhoods_tsv(spark, str(tmp_path / "map.tsv")).collect())) == [(1, None), (2, "Elm Park")]
    days = read_calendar_tsv(spark, str(tmp_path / "days.tsv")).collect()
    assert sorted((r["listing_id"], r["price"]) for r in days) == [(1, None), (2, "$80.00")]


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    for batch in (0, 1):
        spark.range(batch + 1).write.parquet(f"{tmp_path}/batch_id={batch}")
    (tmp_path / "batch_id=1" / "_SUCCESS").unlink()
    assert read_latest_result(spark, str(tmp_path)).count() == 1
