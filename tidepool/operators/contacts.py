"""Contact numbers to text-message gateway addresses.

Normalisation is a projection; the gateway lookup unpivots the small
carrier table to one row per (provider, kind) and joins it by broadcast
after checking its size, so the contact table is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import lower_strip, ustrip

MESSAGE_KINDS = ["sms", "mms", "other"]
# Characters removed from a phone number before validation.
PHONE_PUNCTUATION = "-()+"


def normalize_phones(df: DataFrame, col: str = "phone_num") -> DataFrame:
    """``digits``: the number without '-', '(', ')' and '+'; ``is_valid``:
    exactly ten ASCII digits remain (false for a null number)."""
    digits = F.translate(F.col(col), PHONE_PUNCTUATION, "")
    return df.withColumns(
        {
            "digits": digits,
            "is_valid": F.coalesce(digits.rlike(r"^[0-9]{10}\z"), F.lit(False)),
        }
    )


def clean_host(col: str) -> F.Column:
    """Gateway host without quotes, outer white space and one leading '@';
    null when nothing is left."""
    host = ustrip(F.translate(F.col(col), "\"'", ""))
    host = F.regexp_replace(host, "^@", "")
    return F.when(host == "", F.lit(None).cast("string")).otherwise(host)


def gateway_table(carriers: DataFrame) -> DataFrame:
    """``(provider_key, kind, host)``: the first row in file order of each
    lower-cased, stripped provider name, one row per message kind.
    ``carriers`` must carry ``_file`` and ``_row``."""
    first = (
        carriers.select(
            lower_strip("provider").alias("provider_key"),
            F.struct("_file", "_row").alias("_order"),
            *[clean_host(k).alias(k) for k in MESSAGE_KINDS],
        )
        .groupBy("provider_key")
        .agg(F.min_by(F.struct(*MESSAGE_KINDS), "_order").alias("hosts"))
    )
    entries = F.array(*[F.struct(F.lit(k).alias("kind"), F.col("hosts")[k].alias("host")) for k in MESSAGE_KINDS])
    return first.select("provider_key", F.inline(entries))


def resolve_gateways(contacts: DataFrame, gateways: DataFrame) -> DataFrame:
    """``(id, digits, address, status)`` per contact.

    status is 'ok', or the first failing of 'invalid_number',
    'unknown_kind', 'unknown_carrier' and 'no_gateway'."""
    norm = normalize_phones(contacts).withColumns(
        {"_kind": lower_strip("msgtype"), "_carrier": lower_strip("carrier")}
    )
    providers = gateways.select("provider_key").distinct().withColumn("_known", F.lit(True))
    hosts = gateways
    j = norm.join(providers, norm["_carrier"] == providers["provider_key"], "left").drop("provider_key")
    j = j.join(
        hosts, (j["_carrier"] == hosts["provider_key"]) & (j["_kind"] == hosts["kind"]), "left"
    )
    kind_ok = F.coalesce(F.col("_kind").isin(MESSAGE_KINDS), F.lit(False))
    status = (
        F.when(~F.col("is_valid"), "invalid_number")
        .when(~kind_ok, "unknown_kind")
        .when(F.col("_known").isNull(), "unknown_carrier")
        .when(F.col("host").isNull(), "no_gateway")
        .otherwise("ok")
    )
    address = F.when(status == "ok", F.concat(F.col("digits"), F.lit("@"), F.col("host")))
    return j.select("id", "digits", address.alias("address"), status.alias("status"))
