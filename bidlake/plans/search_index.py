"""Load the daily documents into a search engine's daily indices.

The job writes bulk files, compressed as the engine takes them: a line that names a document's index, type and id, then a
line with the document.  Spark moves a load's files to their place when all of them
are written, so a load that fails leaves none.  Documents are put under their id, so
loading one again replaces it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from ..operators.keyed import latest_per_key
from ..session import ensure_conf, shared_dir
from ..sources.tables import read_if_stored
from .pipeline import with_stages
from .tables import read_documents, stored_documents

PREFIX = "mss"
TYPE = "bidding_bundle"
#: Every record of a bulk file begins with this, and no document has a raw line feed.
ACTION = '{"index":'


def camel_case(name: str) -> str:
    return re.sub(r"_(\w)", lambda m: m[1].upper(), name)


def camel_cased(kind: DataType) -> DataType:
    """A type whose fields are named as in the engine's documents."""
    if isinstance(kind, StructType):
        return StructType([StructField(camel_case(f.name), camel_cased(f.dataType)) for f in kind])
    return ArrayType(camel_cased(kind.elementType)) if isinstance(kind, ArrayType) else kind


def index_name(prefix: str) -> Column:
    return F.concat(F.lit(f"{prefix}-"), F.date_format("ts", "yyyy.MM.dd"))


def bulk_records(documents: DataFrame, prefix: str) -> DataFrame:
    """One ``value`` per document: its action line and its own line."""
    action = F.to_json(F.struct(F.struct(index_name(prefix).alias("_index"), F.lit(TYPE).alias("_type"),
                                         F.col("bid_id").alias("_id")).alias("index")), {"ignoreNullFields": "false"})
    fields = [(F.unix_millis("ts") if f.name == "ts" else F.col(f.name).cast(camel_cased(f.dataType))).alias(camel_case(f.name))
              for f in documents.schema if f.name != "event_date"]
    return documents.select(F.concat_ws("\n", action, F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})).alias("value"))


def write_bulk_load(documents: DataFrame, root: str, prefix: str = PREFIX) -> None:
    """Add the bulk files of one load to ``root``, after those of all earlier loads."""
    earlier = read_if_stored(documents.sparkSession, f"{root}/loads")
    load = 0 if earlier is None else earlier.agg(F.max("load")).first()[0] + 1
    bulk_records(documents, prefix).write.option("compression", "gzip").text(f"{root}/bulk/load={load}")
    documents.sparkSession.range(1).select(F.lit(load).alias("load")).coalesce(1).write.mode("append").parquet(f"{root}/loads")


def indexed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What the indices hold once all bulk files in ``root`` are loaded, the latest load last."""
    city = "extCity struct<name:string>"
    record = F.split(F.regexp_replace("value", r'^\{"index":', ""), "\n", 2)
    action = F.from_json(F.concat(F.lit(ACTION), record[0]), "index struct<_index:string,_id:string>")["index"]
    document = F.from_json(record[1], f"ts bigint, ipinyouId string, payingPrice double, keywords string, {city}")
    rows = (spark.read.option("lineSep", "\n" + ACTION).text(f"{root}/bulk")
            .select("load", action.alias("a"), document.alias("d"))
            .select(F.col("a._index").alias("index_name"), F.col("a._id").alias("doc_id"), "load", "d.ts",
                    F.col("d.ipinyouId").alias("ipinyou_id"), F.col("d.payingPrice").alias("paying_price"), "d.keywords",
                    F.col("d.extCity.name").alias("city_name")))
    return latest_per_key(rows, ["index_name", "doc_id"], ["load"])


def search_index_load(spark: SparkSession, data_dir: str, prefix: str = PREFIX, root: str | None = None) -> DataFrame:
    """Write all daily documents as bulk files, twice, and return what the indices hold after both loads."""
    ensure_conf(spark)
    root = root or shared_dir(spark, "search-index")
    documents = read_documents(stored_documents(spark, data_dir))
    for _ in range(2):
        write_bulk_load(documents, root, prefix)
    return indexed_documents(spark, root)


# Reference SQL (DuckDB): the documents that the indices hold.
SEARCH_INDEX_LOAD_SQL = with_stages("""
SELECT 'mss-' || strftime(ts, '%Y.%m.%d') AS index_name, bid_id AS doc_id, epoch_ms(ts) AS ts, ipinyou_id, paying_price,
       array_to_string(keywords, ',') AS keywords, city_name
FROM daily_documents
""")
