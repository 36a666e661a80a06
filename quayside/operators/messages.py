"""Fields of securities settlement messages (one tag per line), as array and regex expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import text

# A block line: ':' two digits, an upper-case letter, ':' and an upper-case word, e.g. ":16R:GENL".
TAG_LINE = r"^:([0-9]{2}[A-Z]):([A-Z]+)$"
SEME_PREFIX = ":20C::SEME//"
SEME_REF = r"^:20C::SEME//([A-Za-z0-9]+)"
OPTION_LINE = r"^:20C:([AB])$"
PARTY_PREFIX = ":50H:/"
BANK_PREFIX = ":95P::SELL//"
BANK_CODE = r"^[A-Za-z0-9]{8}([A-Za-z0-9]{3})?$"
MAX_ACCOUNT, MAX_LINE, MAX_ADDRESS_LINES = 34, 35, 4


def tags(msgs: DataFrame) -> DataFrame:
    """One row per block line: 1-based line number, tag and mnemonic."""
    exploded = msgs.select("msg_id", F.posexplode(text.lines(F.col("body"))).alias("_i", "_l"))
    return exploded.filter(F.col("_l").rlike(TAG_LINE)).select(
        "msg_id", (F.col("_i") + 1).cast("int").alias("line_no"),
        F.regexp_extract("_l", TAG_LINE, 1).alias("tag"), F.regexp_extract("_l", TAG_LINE, 2).alias("mnemonic"))


def _first(lines, pred):
    return F.try_element_at(F.filter(lines, pred), F.lit(1))


def references(msgs: DataFrame) -> DataFrame:
    """Sender's reference (first SEME line) and reference option (first line exactly :20C:A or :20C:B)."""
    ls = text.lines(F.col("body"))
    seme = _first(ls, lambda s: s.startswith(SEME_PREFIX))
    opt = _first(ls, lambda s: s.rlike(OPTION_LINE))
    return msgs.select("msg_id", F.nullif(F.regexp_extract(seme, SEME_REF, 1), F.lit("")).alias("seme_ref"),
                       F.regexp_extract(opt, OPTION_LINE, 1).alias("option"))


def parties(msgs: DataFrame) -> DataFrame:
    """Ordering customer's account and address lines with length flags, and the counterparty bank code."""
    ls = text.lines(F.col("body"))
    base = msgs.select("msg_id", ls.alias("_ls"))
    pos = F.array_position(F.transform("_ls", lambda s: s.startswith(PARTY_PREFIX)), True)
    with_pos = base.withColumn("_p", pos)
    after = F.slice("_ls", F.col("_p") + 1, F.greatest(F.size("_ls") - F.col("_p"), F.lit(0)))
    stop = F.array_position(F.transform(after, lambda s: s.startswith(":")), True)
    block = F.when(stop > 0, F.slice(after, 1, stop - 1)).otherwise(after)
    staged = with_pos.withColumn("_block", F.when(F.col("_p") > 0, block))
    has = F.col("_p") > 0
    account = F.when(has, F.substring(F.element_at("_ls", F.col("_p").cast("int")), len(PARTY_PREFIX) + 1, 1 << 20))
    address = F.when(has, F.slice("_block", 1, MAX_ADDRESS_LINES))
    bank_line = _first(F.col("_ls"), lambda s: s.startswith(BANK_PREFIX))
    bank = F.when(bank_line.isNotNull(), F.substring(bank_line, len(BANK_PREFIX) + 1, 1 << 20))
    out = staged.select("msg_id", account.alias("account"), address.alias("address"), bank.alias("bank_code"),
                        F.col("_block"))
    return out.select(
        "msg_id", "account", "address",
        F.when(F.col("account").isNotNull(), F.length("account") > MAX_ACCOUNT).alias("long_account"),
        F.when(F.col("address").isNotNull(), F.exists("address", lambda s: F.length(s) > MAX_LINE)).alias("long_line"),
        F.when(F.col("_block").isNotNull(), F.size("_block") > MAX_ADDRESS_LINES).alias("too_many_lines"),
        "bank_code",
        F.when(F.col("bank_code").isNotNull(), F.col("bank_code").rlike(BANK_CODE)).alias("bank_code_ok"))
