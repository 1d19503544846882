"""The catalog as CommerceML, the XML exchange format of the accounting package.

Every file is a document of its own with up to about FILE_PRODUCTS products: the
groups they belong to, the products with their properties, and the offers with
price and quantity. All lines are built by Spark; a file is one sorted partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.functions.text import clean_text
from facetflow.operators.enrich import CATALOG_COLUMNS
from facetflow.sources.versioned import latest_path, next_path

FILE_PRODUCTS = 20_000
# Characters that XML 1.0 can't hold in any form.
FORBIDDEN = r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
# White space other than spaces is written as references, or a parser would change it.
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\r": "&#13;", "\n": "&#10;", "\t": "&#9;"}
PROPERTIES = ["color", "size", "shape", "fixation", "cut"]
TEXTS = ["sku", "name", "category", *PROPERTIES]
CATALOG = "sku string, name string, price long, quantity decimal(38,18), category string, color string, size string, shape string, fixation string, cut string"

HEAD = '<?xml version="1.0" encoding="UTF-8"?>\n<КоммерческаяИнформация ВерсияСхемы="2.10">\n<Классификатор><Ид>catalog</Ид><Наименование>Каталог</Наименование><Группы>'
CLASSIFIED = "</Группы><Свойства>" + "".join(f"<Свойство><Ид>{p}</Ид><Наименование>{p}</Наименование></Свойство>" for p in PROPERTIES) + "</Свойства></Классификатор>"
PRODUCTS = "<Каталог><Ид>catalog</Ид><ИдКлассификатора>catalog</ИдКлассификатора><Наименование>Каталог</Наименование><Товары>"
OFFERS = "</Товары></Каталог>\n<ПакетПредложений><Ид>offers</Ид><ИдКаталога>catalog</ИдКаталога><Предложения>"
END = "</Предложения></ПакетПредложений>\n</КоммерческаяИнформация>"


def last_per_sku(catalog: DataFrame) -> DataFrame:
    """One row per SKU, the last of the catalog, in text that XML can hold; rows without a SKU are left out."""
    texts = {c: F.nullif(F.regexp_replace(c, FORBIDDEN, ""), F.lit("")) for c in TEXTS}
    rows = catalog.withColumns(texts).withColumn("sku", clean_text("sku")).filter("sku is not null")
    return rows.groupBy("sku").agg(F.max_by(F.struct(*CATALOG_COLUMNS[1:]), "catalog_row").alias("row")).select("sku", "row.*")


def _tag(name: str, value: Column) -> Column:
    """An element with escaped text; nothing for NULL."""
    for plain, written in ESCAPES.items():
        value = F.replace(value, F.lit(plain), F.lit(written))
    return F.coalesce(F.concat(F.lit(f"<{name}>"), value, F.lit(f"</{name}>")), F.lit(""))


def write_commerceml(products: DataFrame, root: str) -> str:
    """Write products (see last_per_sku) as a new version under ``root``; returns its path. Without products one empty catalog is written."""
    spark = products.sparkSession
    files = max(1, -(-products.count() // FILE_PRODUCTS))
    products = products.withColumn("file", F.pmod(F.xxhash64("sku"), F.lit(files)).cast("int"))
    group = F.when(F.col("category").isNotNull(), F.sha2("category", 256))
    values = [
        F.when(F.col(p).isNotNull(), F.concat(F.lit(f"<ЗначенияСвойства><Ид>{p}</Ид>"), _tag("Значение", F.col(p)), F.lit("</ЗначенияСвойства>")))
        for p in PROPERTIES
    ]
    groups = F.coalesce(F.concat(F.lit("<Группы><Ид>"), group, F.lit("</Ид></Группы>")), F.lit(""))
    parts = [_tag("Ид", F.col("sku")), _tag("Артикул", F.col("sku")), _tag("Наименование", F.col("name")), groups]
    product = F.concat(F.lit("<Товар>"), *parts, F.lit("<ЗначенияСвойств>"), F.concat_ws("", *values), F.lit("</ЗначенияСвойств></Товар>"))
    price = F.coalesce(F.concat(F.lit("<Цены><Цена><ЦенаЗаЕдиницу>"), F.col("price").cast("string"), F.lit("</ЦенаЗаЕдиницу></Цена></Цены>")), F.lit(""))
    offer = F.concat(F.lit("<Предложение>"), _tag("Ид", F.col("sku")), price, _tag("Количество", F.col("quantity").cast("string")), F.lit("</Предложение>"))

    def lines(place: int, line: Column, order: Column | None = None) -> Column:
        return F.struct(F.lit(place).alias("place"), (F.lit("") if order is None else order).alias("order"), line.alias("value"))

    frame = [(0, HEAD), (2, CLASSIFIED), (3, PRODUCTS), (5, OFFERS), (7, END)]
    frames = spark.range(files).select(F.col("id").cast("int").alias("file"), F.inline(F.array(*[lines(k, F.lit(x)) for k, x in frame])))
    named = products.filter("category is not null").select("file", "category").distinct()
    named = named.select("file", F.inline(F.array(lines(1, F.concat(F.lit("<Группа>"), _tag("Ид", F.sha2("category", 256)), _tag("Наименование", F.col("category")), F.lit("</Группа>")), F.col("category")))))
    body = products.select("file", F.inline(F.array(lines(4, product, F.col("sku")), lines(6, offer, F.col("sku")))))
    _, path = next_path(spark, root, "version")
    every = frames.unionByName(named).unionByName(body).repartitionById(files, F.col("file")).sortWithinPartitions("file", "place", "order")
    every.select("value").write.text(path)
    return path


def read_commerceml(spark: SparkSession, root: str) -> DataFrame:
    """The products of the newest version, with the values of their groups, properties and offers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                document = ElementTree.fromstring(content.as_py())
                groups = {x.findtext("Ид"): x.findtext("Наименование") for x in document.iter("Группа")}
                offers = {x.findtext("Ид"): x for x in document.iter("Предложение")}
                rows = []
                for x in document.iter("Товар"):
                    offer = offers[x.findtext("Ид")]
                    price, quantity = offer.findtext("Цены/Цена/ЦенаЗаЕдиницу"), offer.findtext("Количество")
                    values = {v.findtext("Ид"): v.findtext("Значение") for v in x.iter("ЗначенияСвойства")}
                    rows.append(
                        {"sku": x.findtext("Ид"), "name": x.findtext("Наименование"), "category": groups.get(x.findtext("Группы/Ид"))}
                        | {"price": price and int(price), "quantity": quantity and Decimal(quantity)}
                        | values
                    )
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(latest_path(spark, root, "version"))
    return files.select("content").mapInArrow(run, CATALOG)


SCHEMA = pa.schema(
    [(c, pa.int64() if c == "price" else pa.decimal128(38, 18) if c == "quantity" else pa.string()) for c in CATALOG_COLUMNS]
)
