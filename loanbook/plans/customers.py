"""Customer entity resolution over the raw customer codes.

Customer codes arrive in many spellings of one customer: leading spaces,
lower case, accented letters, company suffixes, names cut to different
lengths, and numeric parts written ``7``, `` 7``, ``7 `` or ``007``.  Each
delivered code is reduced to a key -- its whole accent-folded, upper-cased
name without spaces, plus the numeric part without spaces or leading zeros --
and codes sharing a key are one entity.  Grouping by the key replaces any
pairwise comparison of codes, so the work is a pair of aggregations and
never grows with the square of the number of spellings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions import columns as C
from loanbook.sources.readers import TableFolder

# Accented letters and the plain letters they fold to, position by position.
ACCENTED = "ÀÁÂÃÄÅàáâãäåÇçÈÉÊËèéêëÌÍÎÏìíîïÑñÒÓÔÕÖØòóôõöøÙÚÛÜùúûüÝýÿŁłŃńŚśŹźŻżĆćĘęĄą"
UNACCENTED = "AAAAAAaaaaaaCcEEEEeeeeIIIIiiiiNnOOOOOOooooooUUUUuuuuYyyLlNnSsZzZzCcEeAa"

# Folded names that stand for a missing one.
PLACEHOLDERS = ("", "NOTSPECIFIED", "UNKNOWN", "NONE", "N/A")


def folded_name(name: Column) -> Column:
    """Name in upper case without accents, trimmed, inner spaces collapsed."""
    plain = F.translate(name, ACCENTED, UNACCENTED)
    return F.upper(F.regexp_replace(F.trim(plain), r"\s+", " "))


def name_key(name: Column) -> Column:
    """The whole folded name without spaces."""
    return F.replace(folded_name(name), F.lit(" "), F.lit(""))


def number_key(number: Column) -> Column:
    """Numeric part without spaces or leading zeros (``007`` and `` 7`` are ``7``)."""
    digits = F.regexp_replace(number, r"\s+", "")
    stripped = F.regexp_replace(digits, r"^0+(?=.)", "")
    return stripped


def with_entity_keys(codes: DataFrame) -> DataFrame:
    """Add entity_key to distinct customer codes (clcad121, clcnd121).

    A name of exactly the width that the customer key keeps may be cut.  It
    joins the longer name that it begins, if there is just one with its number.
    Codes without a real name identify nobody and stay apart.
    """
    named = codes.withColumn("__name", name_key(F.col("clcad121"))).withColumn("__number", number_key(F.col("clcnd121")))
    named = named.withColumn("__stem", F.substring("__name", 1, C.CUSTOMER_NAME_WIDTH))
    long = named.filter(F.length("__name") > C.CUSTOMER_NAME_WIDTH).groupBy("__stem", "__number").agg(
        F.count_distinct("__name").alias("__names"), F.min("__name").alias("__long"))
    cut = (F.length("__name") == C.CUSTOMER_NAME_WIDTH) & (F.col("__names") == 1)
    nobody = F.col("__name").isin(*PLACEHOLDERS)
    key = F.when(nobody, F.concat(F.lit("?"), "clcad121", F.lit("|"), "clcnd121")).otherwise(
        F.concat_ws("|", F.when(cut, F.col("__long")).otherwise(F.col("__name")), "__number"))
    return named.join(long, ["__stem", "__number"], "left").select("clcad121", "clcnd121", key.alias("entity_key"))


def resolve_customers(raw: DataFrame) -> DataFrame:
    """One row per delivered customer code with the entity it belongs to.

    Columns: the two raw code parts, the customer key built from them, the
    entity key, rows and distinct accounts of the code, and the number of
    codes, rows and distinct accounts of its entity.
    """
    rows = raw.filter(F.col("clcad121").isNotNull() & F.col("clcnd121").isNotNull()).select("clcad121", "clcnd121", "acnod121")
    keys = with_entity_keys(rows.select("clcad121", "clcnd121").distinct())
    codes = rows.join(keys, ["clcad121", "clcnd121"])
    per_code = codes.groupBy("clcad121", "clcnd121", "entity_key").agg(
        F.count(F.lit(1)).alias("code_rows"), F.count_distinct("acnod121").alias("code_accounts")
    )
    per_entity = codes.groupBy("entity_key").agg(
        F.count(F.lit(1)).alias("entity_rows"), F.count_distinct("acnod121").alias("entity_accounts")
    )
    variants = per_code.groupBy("entity_key").agg(F.count(F.lit(1)).alias("entity_codes"))
    out = per_code.join(per_entity, "entity_key").join(variants, "entity_key")
    return out.select(
        "clcad121", "clcnd121",
        C.customer_key(F.col("clcad121"), F.col("clcnd121")).alias("CIF_CUSTOMER_KEY"),
        "entity_key",
        F.col("code_rows").cast("bigint"), F.col("code_accounts").cast("bigint"),
        F.col("entity_codes").cast("bigint"), F.col("entity_rows").cast("bigint"),
        F.col("entity_accounts").cast("bigint"),
    )


def customer_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Group the raw customer codes of ``folder`` into customer entities."""
    return resolve_customers(TableFolder(folder).raw_accounts(spark))
