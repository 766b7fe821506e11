"""Running totals over many partitions against sums written out in the test."""

from itertools import accumulate

from zonemetrics.llm.prefix_sums import with_starts


def test_totals_whatever_the_columns_are_called(spark):
    rows = [(n * 7 % 101, n % 5, ["a", "b", None][n % 3]) for n in range(101)]
    df = spark.createDataFrame(rows, "part int, total int, rows string").repartition(7)
    found = {r.part: (r.row_start, r.size_start) for r in with_starts(df, ["part"], "total").collect()}
    sizes = [total for _, total, _ in sorted(rows, key=lambda r: r[0])]
    assert found == {i: (i, start) for i, start in enumerate([0, *accumulate(sizes)][:-1])}
    within = with_starts(df, ["part"], "total", within="rows").collect()
    for group in ("a", "b", None):
        own = sorted((r for r in within if r.rows == group), key=lambda r: r.part)
        assert [r.row_start for r in own] == list(range(len(own)))
        assert [r.size_start for r in own] == [0, *accumulate(r.total for r in own)][:-1]
