"""The dated archive: each record once, and erasing only where people's data is."""

from helpers import envelope, log_df
from rowtide.sinks.archive import TopicArchive


def test_copies_enter_once_and_erasing_rewrites_only_their_days(spark, tmp_path):
    day = 86_400
    lines = [envelope("c", "a"), envelope("c", "b", t=1), None, "no json", envelope("d", "a", t=4), ""]
    log = log_df(spark, lines, step=day / 2)  # two records a day
    archive = TopicArchive(spark, str(tmp_path))
    archive.append(log.where("log_offset < 3"), "q", 0)
    for _ in range(2):
        archive.append(log.where("log_offset <> 1"), "q", 1)
    assert sorted((r.log_offset, r.value) for r in archive.read().collect()) == sorted(enumerate(lines), key=lambda r: r[0])
    files = {str(f): f.stat().st_mtime for f in tmp_path.glob("data/**/*.parquet")}

    archive.erase(spark.createDataFrame([("a",), ("nobody",)], "user_id string"))
    got = {r.log_offset: (r.value, r.erased) for r in archive.read().collect()}
    assert got == {k: (None, True) if k in (0, 4) else (line, False) for k, line in enumerate(lines)}
    left = {str(f) for f in tmp_path.glob("data/**/*.parquet")}
    days = lambda names: {name.split("day=")[1][:10] for name in names}
    assert days(files.keys() - left) == days(left - files.keys()) == {"2026-03-01", "2026-03-03"}
    archive.erase(spark.createDataFrame([("a",)], "user_id string"))
    assert archive.read().count() == len(lines)
