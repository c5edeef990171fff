"""Secret scans against plain regular expressions; all credentials are made up for the tests."""

import hashlib
import re

from pyspark.sql import functions as F

from bidlake.llm.secrets import RULES, Rule, documents_with_secrets, scan_versions

KEY = "AKIA" + "Q7" * 9
HEX = "0123456789abcdef" * 2
TEXTS = [None, "", "nothing here", f"password = 'hunter22' and {KEY}.", f"é TOKEN: \"{HEX}\" {HEX}", "secret=token: abcdefgh",
         f"passwd=abc secret: x_y-z.123 AKIA{'A' * 15} AKIA{'B' * 16}AKIA{'C' * 20}", f"{HEX[:23]} {HEX[:24]}\n{HEX}",
         f"token={HEX} " * 300, "Api_Key:\"abcdef", "apikey   =   'abcde'", "x" * 2_000_000 + f" secret={HEX}"]


def spans(text):
    out = []
    for order, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m.group(rule.value)) >= rule.least:
                out.append((m.start(), order, f"{rule.name}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(out))


def test_every_document_has_the_spans_of_plain_patterns(spark, tmp_path):
    rows = [(i % 14, t) for i, t in enumerate(TEXTS * 2)]
    (spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("old")).withColumn("blob", F.lit(1))
     .write.parquet(str(tmp_path / "documents.parquet")))
    found = documents_with_secrets(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.spans) for r in found) == sorted((i, spans(t)) for i, t in rows)
    for r in found:
        assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [r.spans.count(f"{k}:") for k in ("assign", "access", "hex")]


def test_content_is_scanned_once_per_rule_version(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    schema = "file string, version int, text string"
    first = spark.createDataFrame([("a", 1, f"token={HEX}"), ("b", 1, f"token={HEX}"), ("c", 1, None)], schema)
    scan = lambda rows, rules=RULES: {(r.file, r.version): [s.rule for s in r.spans]
                                      for r in scan_versions(spark, rows, ledger, ["file", "version"], rules).collect()}
    noted = lambda: sorted(tuple(sorted(r.rules)) for r in spark.read.parquet(f"{ledger}/scans").collect())
    assert scan(first) == {("a", 1): ["assign", "hex"], ("b", 1): ["assign", "hex"], ("c", 1): []}
    every = tuple(sorted(r.key for r in RULES))
    assert noted() == [every] * 2

    # moved and old contents are known; only the new one is scanned
    second = first.unionByName(spark.createDataFrame([("b", 2, "password: letmein"), ("d", 1, f"token={HEX}")], schema))
    assert scan(second) == {("a", 1): ["assign", "hex"], ("b", 1): ["assign", "hex"], ("c", 1): [], ("b", 2): ["assign"],
                            ("d", 1): ["assign", "hex"]}
    assert noted() == [every] * 3

    # a changed rule goes over all contents, the others do not
    stricter = (Rule("assign", RULES[0].pattern, 2, 20, version=2), *RULES[1:])
    assert scan(second, stricter)[("b", 2)] == [] and scan(second, stricter)[("d", 1)] == ["assign", "hex"]
    assert noted() == [every] * 3 + [("assign@2",)] * 3


def test_no_versions(spark, tmp_path):
    none = spark.createDataFrame([], "file string, text string")
    assert scan_versions(spark, none, str(tmp_path / "ledger"), ["file"]).count() == 0
