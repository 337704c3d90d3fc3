"""Field-visit and voice-bot transcript signals per borrower."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.functions.expressions import exact_flag, strip_ws
from duesight.operators.stats import KEY

# Visit outcomes counted per borrower, matched exactly.
VISIT_OUTCOMES = ("MET", "DOOR_LOCKED", "SHIFTED")

# Keywords searched for in visit remarks (case-insensitive substrings).
REMARK_KEYWORDS = ("promise", "paid", "refuse", "shift", "dispute")

# Transcript intents and sentiments counted per borrower, compared after
# upper-casing and trimming the transcript's value.
TRANSCRIPT_INTENTS = ("PROMISE_TO_PAY", "ALREADY_PAID", "DISPUTE", "REFUSED", "WRONG_NUMBER")
TRANSCRIPT_SENTIMENTS = ("POSITIVE", "NEGATIVE")


def visit_outcomes(visits: DataFrame, outcomes=VISIT_OUTCOMES) -> DataFrame:
    """Visits and the count of each listed outcome per borrower."""
    return (visits.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("visits"),
                 *[F.sum(exact_flag("outcome", o)).cast("bigint").alias(o.lower())
                   for o in outcomes]))


def visit_location(visits: DataFrame) -> DataFrame:
    """Mean non-null latitude and longitude, and the last visit time."""
    return (visits.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.avg("lat").alias("mean_lat"), F.avg("lon").alias("mean_lon"),
                 F.max("visited_at").alias("last_visit_time")))


def keyword_flag(text: Column, keyword: str) -> Column:
    """1 when the lower-cased text contains the lower-cased keyword; null text gives null."""
    return F.when(text.isNotNull(),
                  F.when(F.lower(text).contains(keyword.lower()), F.lit(1)).otherwise(F.lit(0)))


def remark_keyword_flags(visits: DataFrame, keywords=REMARK_KEYWORDS) -> DataFrame:
    """Per borrower, 1 for each keyword that any non-null remark mentions."""
    remarks = F.col("remarks")
    return (visits.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(*[F.coalesce(F.max(keyword_flag(remarks, k)), F.lit(0)).cast("int")
                   .alias(f"remark_{k}") for k in keywords]))


def parsed_transcript(text: str | Column = "transcript_json") -> tuple[Column, Column, Column]:
    """(valid, intent, sentiment) of a transcript.

    Valid means the whole text parses as one JSON object.  The parser stops at the end of the
    first value, so the text is put inside an array and an object: text after the value, or a
    second value, breaks one of them.  The variant parser takes no object that repeats a name, so
    those are read by the plain JSON functions; control characters, which these allow within
    strings, make such a text invalid.
    """
    raw = F.col(text) if isinstance(text, str) else text
    in_list, in_object = F.concat(F.lit("["), raw, F.lit("]")), F.concat(F.lit('{"v":'), raw, F.lit("}"))
    listed, held = F.try_parse_json(in_list), F.try_parse_json(in_object)
    doc = F.try_variant_get(held, "$.v", "variant")
    parsed = F.coalesce(listed.isNotNull() & F.startswith(F.schema_of_variant(doc), F.lit("OBJECT")), F.lit(False))
    repeats_name = F.coalesce(raw.rlike(r"^ *\{[^\x00-\x1f]*\z") & (F.json_array_length(in_list) == 1)
                              & F.json_object_keys(in_object).isNotNull(), F.lit(False))

    def field(name: str) -> Column:
        value = F.when(parsed, F.try_variant_get(doc, f"$.{name}", "string")).when(repeats_name, F.get_json_object(raw, f"$.{name}"))
        return F.upper(strip_ws(value))

    return parsed | repeats_name, field("intent"), field("sentiment")


def transcript_signals(callbacks: DataFrame) -> DataFrame:
    """Calls, valid transcripts, and counts by stated intent and sentiment per borrower."""
    valid, intent, sentiment = parsed_transcript("transcript_json")
    rows = callbacks.where(F.col(KEY).isNotNull()).select(
        KEY, valid.alias("valid"), intent.alias("intent"), sentiment.alias("sentiment"))
    return rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("valid")).alias("valid_transcripts"),
        *[F.count_if(F.col("intent") == i).alias(i.lower()) for i in TRANSCRIPT_INTENTS],
        *[F.count_if(F.col("sentiment") == s).alias(f"{s.lower()}_sentiment")
          for s in TRANSCRIPT_SENTIMENTS],
    )
