"""Events found by user in the stored table, and bulk files for a search engine."""

import pytest

from bidlake.plans import search_index, tables
from bidlake.plans.pipeline import BidLog


def rows_scanned(df):
    """Rows that the file scans of a query handed on, after it ran."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    found, todo = 0, [plan]
    while todo:
        node = todo.pop()
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
            continue
        if node.getClass().getSimpleName().endswith("QueryStageExec"):
            todo.append(node.plan())
            continue
        if node.getClass().getSimpleName() == "FileSourceScanExec":
            found += node.metrics().apply("numOutputRows").value()
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
    return found


def test_a_lookup_by_user_skips_row_groups_without_the_user(spark, sf_small, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    # as in a large table, whose user ids do not fit a dictionary
    conf.set("parquet.enable.dictionary", "false")
    try:
        table = tables.write_events(BidLog(spark, sf_small), str(tmp_path / "events"))
    finally:
        conf.unset("parquet.enable.dictionary")
    counts = table.stored().groupBy("ipinyou_id").count().orderBy("count", "ipinyou_id").collect()
    user, everything = counts[len(counts) // 4].ipinyou_id, sum(r["count"] for r in counts)
    found = lambda: tables.events_of_user(table, user, "2013-01-01", "2014-01-01").select("ts", "bid_id")
    want = tables.read_events(table).where(f"ipinyou_id = '{user}'").select("ts", "bid_id")
    assert sorted(found().collect()) == sorted(want.collect()) != []
    # page indexes would hide what the Bloom filters do
    try:
        conf.set("parquet.filter.columnindex.enabled", "false")
        with_filters = rows_scanned(found())
        conf.set("parquet.filter.bloom.enabled", "false")
        assert with_filters < rows_scanned(found()) <= everything
    finally:
        for name in ("columnindex", "bloom"):
            conf.unset(f"parquet.filter.{name}.enabled")


def test_documents_loaded_twice_stand_once_in_their_index(spark, sf_small, tmp_path):
    root = str(tmp_path / "index")
    found = search_index.search_index_load(spark, sf_small, root=root).collect()
    want = tables.sink_daily_documents(spark, sf_small).selectExpr(
        "concat('mss-', date_format(ts, 'yyyy.MM.dd'))", "bid_id", "unix_millis(ts)", "ipinyou_id", "paying_price", "keywords", "ext_city.name")
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, map(tuple, want.collect())))
    assert spark.read.text(f"{root}/bulk").count() == 4 * len(found)


def test_bulk_files_are_compressed(spark, tmp_path):
    """A made-up document whose text repeats takes a fraction of its length on disk."""
    docs = spark.range(1).selectExpr("'id' as bid_id", "'user' as ipinyou_id", "repeat('keyword,', 10000) as keywords",
                                     "timestamp'2013-06-05 12:00:00' as ts", "1.5D as paying_price", "named_struct('name', 'city') as ext_city")
    search_index.write_bulk_load(docs, str(tmp_path))
    assert sum(f.stat().st_size for f in (tmp_path / "bulk").rglob("part-*")) < 8000
    assert len(search_index.indexed_documents(spark, str(tmp_path)).first().keywords) == 80000


def test_a_load_that_fails_adds_no_document(spark, sf_small, tmp_path):
    root = str(tmp_path / "index")
    documents = tables.read_documents(tables.write_documents(BidLog(spark, sf_small), str(tmp_path / "documents")))
    search_index.write_bulk_load(documents.limit(5), root)
    broken = documents.repartition(4).selectExpr("* except (keywords)", "if(bid_id > '8', raise_error('made-up failure'), keywords) as keywords")
    with pytest.raises(Exception):
        search_index.write_bulk_load(broken, root)
    assert search_index.indexed_documents(spark, root).count() == 5


def test_odd_texts_survive_the_bulk_files(spark, tmp_path):
    """Made-up documents with quotes, line feeds, nulls and the words that begin a record."""
    odd = ['"quoted" é', 'a\n{"index":{"_id":"x"}}\nb', None, "", "\\u0041"]
    docs = spark.createDataFrame([(f"id{i}\"", t, t) for i, t in enumerate(odd)], "bid_id string, ipinyou_id string, keywords string").selectExpr(
        "*", "timestamp'2013-06-05 23:59:59.999' as ts", "1.5D as paying_price", "named_struct('name', keywords, 'state_id', 1) as ext_city")
    search_index.write_bulk_load(docs, str(tmp_path / "index"))
    found = {r.doc_id: r for r in search_index.indexed_documents(spark, str(tmp_path / "index")).collect()}
    for i, text in enumerate(odd):
        r = found[f"id{i}\""]
        assert (r.ipinyou_id, r.keywords, r.city_name, r.index_name, r.ts) == (text, text, text, "mss-2013.06.05", 1370476799999)
