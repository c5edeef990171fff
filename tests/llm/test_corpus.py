"""Language, mixing, benchmark filter, URL rules, archives, page text and the pipeline."""

import hashlib
import os
import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bidlake.llm.decontamination import find_leaks, without_leaks
from bidlake.llm.html import best_container, extract_main_text, parse_page, text_at
from bidlake.llm.language import document_languages, fit, identify_languages
from bidlake.llm.mixing import mix_sources, water_fill
from bidlake.llm.urlrules import judge_urls
from bidlake.llm.warc import parse_archive, read_archives, with_revisits, write_archives


def test_language_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = document_languages(spark, folder).filter("held_out")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth.filter("lang is not null"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_language_of_odd_texts(spark):
    model = fit(["the cat and the dog", "le chat et le chien", "der hund und die katze"], ["en", "fr", "de"])
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "the dog and the cat"), (5, "é"), (6, "le chien")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang_pred", F.lit("old"))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 6)] == ["und", "und", "und", "en", "fr"]
    assert found[5].lang_pred != "und" and all(0 <= r.lang_score <= 1 for r in found.values())
    assert identify_languages(docs, fit([], [])).filter("lang_pred != 'und'").count() == 0
    assert identify_languages(docs.limit(0), model).count() == 0


def fill(sizes, weights, total, epochs):
    """Water-filling step by step: clamp, then share what is left again."""
    full, target = set(), {}
    while True:
        left = total - sum(epochs * sizes[s] for s in full)
        free = [s for s in sizes if s not in full]
        target = {s: epochs * sizes[s] for s in full} | {
            s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if target[s] > epochs * sizes[s]}
        if not over:
            return target
        full |= over


def test_water_filling_equals_repeated_clamping(spark):
    draw = random.Random(2)
    sizes = {f"s{i}": draw.randint(1, 1000) for i in range(12)}
    weights = {s: float(draw.randint(1, 9)) for s in sizes}
    rows = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight double")
    total = 1.5 * sum(sizes.values())
    found = {r.source: r.target for r in water_fill(rows, F.lit(total), 2.0).collect()}
    assert found == pytest.approx(fill(sizes, weights, total, 2.0))


def test_mix_meets_targets(spark, documents, no_documents):
    docs = documents.unionByName(spark.range(1000, 4000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"),
        F.lit("en").alias("lang"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"), F.lit(0).cast("long").alias("n_chars")))
    mixed = mix_sources(docs).cache()
    assert mixed.count() == docs.count() and mixed.agg(F.max("copies")).first()[0] <= 2
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                         F.max("size").alias("longest")).collect():
        assert abs(r.taken - r.target) <= r.longest
    assert sorted(mixed.collect()) == sorted(mix_sources(docs.repartition(7)).collect())
    assert mix_sources(no_documents).count() == 0


def test_changed_benchmark_passages_are_found(spark, no_documents):
    draw = random.Random(3)
    item = [f"w{draw.randint(0, 10**6)}" for _ in range(30)]
    rows = [(0, "nothing of the kind here"), (1, None), (2, " ".join(item[:12]))]
    for i in range(40):  # 13 words of the item, two of them changed
        part = item[5:18]
        for k in draw.sample(range(13), 2):
            part[k] = "other"
        rows.append((10 + i, "before " * i + " ".join(part).upper() + " after"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(2, 7)} | {(10 + i, 7) for i in range(40)}
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {0, 1}
    assert find_leaks(no_documents, items).count() == find_leaks(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found(spark):
    items, docs, wanted = [], [], set()
    for n in range(1, 14):
        item = [f"n{n}w{i}" for i in range(n)]
        items.append((n, " ".join(item)))
        for before in range(2):
            for k in range(-1, n):  # -1: an exact copy, else one word changed
                part = [w if i != k else "other" for i, w in enumerate(item)]
                if k < 0 or n >= 8:
                    wanted.add((len(docs), n, n - (k >= 0)))
                docs.append((len(docs), "before " * before + " ".join(part) + " after"))
    docs += [(len(docs), ""), (len(docs) + 1, None)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([*items, (20, ""), (21, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.matched) for r in found.collect()} == wanted


def test_url_rules_equal_brute_force(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "example.com", "/en/a/b"), ("block", "net", "/es/"), ("allow", "net", "")]
    hosts = ["www.example.com", "a.www.example.com", "example.com", "notexample.com", "x.net", "net", "org", "Example.COM"]
    paths = ["", "/", "/en/", "/en/a/c", "/en/a/b/d", "/en", "/es/x", "/fr/?q=/es/", "/en/#x"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "no-scheme.com/en/", "a://b.com?x://y"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                       spark.createDataFrame(rules, "verdict string, host string, path string"))
    rows = {r.page_id: r for r in found.collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, v) for v, h, p in rules if host and f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) == (host, path, rule, verdict)


def test_archives_round_trip(spark, tmp_path):
    html = [f"<p>page {i % 40} é</p>" * (i % 40 + 1) for i in range(300)] + [None, "", "short", "short"]
    pages = spark.createDataFrame([(i, None if i % 9 == 0 else f"http://h/{i} x", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").repartition(2)
    path = str(tmp_path / "archives")
    write_archives(with_revisits(pages), path)
    rows = {r.page_id: r for r in read_archives(spark, path).collect()}
    first = {}
    for i, h in enumerate(html):
        raw = (h or "").encode()
        refers = first.setdefault(raw, i) if len(raw) >= 100 else i
        assert tuple(rows[i]) == (i, len(raw), hashlib.sha256(raw).hexdigest(), "response" if refers == i else "revisit",
                                  None if refers == i else refers)
    files = spark.read.format("binaryFile").load(path).select("content").collect()
    payloads = [block.partition(b"\r\n\r\n")[2] for f in files for fields, block in parse_archive(bytes(f.content))
                if fields["WARC-Type"] == "response"]
    assert set(payloads) == {(h or "").encode() for h in html}


def test_page_text_leaves_out_everything_around_the_article(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
      <div class="cookie-notice">We use cookies</div><div class="content-12"><h1>Head &amp; line</h1><p>First <b>bold</b>
      text&nbsp;here &eacute;<p>Second one<script>if (a < b) "</p>"</script><div class="ad">Buy</div><form>Mail <input></form>
      <!-- <p>hidden</p> --><ul><li>item</ul></div><section id="comments"><p>Great post by a reader, long comment</p></section>
      <aside>More</aside><footer>Imprint</footer></body></html>"""
    rows = [(1, "http://a/1", page), (2, "http://a/2", page.replace("content-12", "content-7")), (3, None, None), (4, "x", "plain")]
    found = {r.page_id: r.text for r in extract_main_text(spark, spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()}
    wanted = "Head & line\nFirst bold text here é\nSecond one\nitem"
    assert found == {1: wanted, 2: wanted, 3: "", 4: "plain"}


def test_headline_and_lead_outside_the_inner_container_are_kept(spark):
    inner = "<h1>Headline</h1><p>The lead.</p><div class='body'><p>" + "Long text. " * 20 + "</p></div>"
    pages = [f"<body><p>Slogan</p><article>{inner}</article></body>", f"<div class='page'><div class='post'>{inner}</div></div>",
             f"<main><section>{inner}</section></main>"]
    rows = [(i, f"http://h{i}/", page) for i, page in enumerate(pages)]
    found = extract_main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {"Headline\nThe lead.\n" + ("Long text. " * 20).strip()} and len(found) == 3


@pytest.mark.parametrize("page", [
    '<div class="content with-sidebar"><article>{0}</article><div class="sidebar">More</div></div>',
    '<div class="post category-social">{0}<div class="social">Share</div></div>',
    '<div class="social-post">{0}</div><div class="banner">Buy</div>',
    '<div id="page"><nav><a href=x>Menu</a></nav><header><h1>Site</h1></header><div class="post">{0}</div><footer>Imprint</footer></div>',
    '<header><h1>Site</h1></header><div class="related"><article><p>Other story</p></article></div><main>{0}</main>',
    '<article>{0}</article><section id="comments"><article class="comment"><p>' + "A long remark. " * 90 + "</p></article></section>"])
def test_names_of_containers_are_only_hints(page):
    text = "<header><h1>Headline</h1></header><p>" + "Long text. " * 20 + "</p><p>The end.</p>"
    parsed = parse_page(f"<html><body>{page.format(text)}</body></html>")
    assert text_at(parsed, best_container(parsed)[0]) == "Headline\n" + ("Long text. " * 20).strip() + "\nThe end."


@pytest.mark.parametrize("part", ["<div>", "<div>x", "<span>x", "<p>x<span>", "<a ", "<a title='", '<a title=">" ', "</b>", "<li><b>x", "<!--", "<"])
def test_time_to_parse_grows_with_the_page(part):
    page = "<article><p>Text</p></article>" + part * (400_000 // len(part))
    before = time.process_time()
    best_container(parse_page(page))
    assert time.process_time() - before < 4


def test_pipeline_stages(spark, documents, tmp_path):
    items = spark.createDataFrame([(1, "nothing that any of the documents would ever hold in its text")], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(spark, stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == documents.columns
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {0, 1, 3, 7, 9} <= ids and not {60, 61, 67, 68, 69} & ids
    assert set(corpus_pipeline.mix_to_target_weights(spark, docs, "").columns) == {*documents.columns, "copies"}


def test_pipeline_keeps_odd_documents_and_clashing_columns(spark, tmp_path):
    """Short benchmark items, null and repeated ids, and columns named like the stages' own; all made up."""
    items = spark.createDataFrame([(1, "Paris"), (2, "the capital of France"), (3, None)], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]
    text = lambda: "Paris the capital of France " + " ".join(draw.choices(words, k=40))
    rows = [(None if i % 10 == 0 else 7 if i % 10 == 1 else i, text(), "en", f"s{i % 3}", 1, f"own{i}", -i, "x", i)
            for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "lang_pred string, n_removed long, kept_sha256 string, copies long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        assert sorted((r.lang_pred, r.n_removed, r.copies) for r in out.collect()) == sorted((r[5], r[6], r[8]) for r in rows), name
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(mixed.columns) == sorted(docs.columns)
    found = mixed.collect()
    assert len({r.lang_pred for r in found}) == len(found) and all(1 <= r.copies <= 2 for r in found)
    assert sum(r.copies for r in found) >= 60 and any(r.doc_id is None for r in found)


def test_pipeline_without_documents(spark, no_documents, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
