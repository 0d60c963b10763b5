"""Pseudonymize personal data with surrogate values of the same kind, so that text still reads naturally.

`personal_data` detects email addresses, phone, card and national id numbers, IPv4 addresses and
personal names. The mapping from entities to surrogates is one-to-one across the corpus, and no
surrogate matches a real entity in the corpus. Given names are the exception to the last rule:
they are swapped for other common names of the same script and gender.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.llm.personal_data import entity_of, may_have_mentions, mention_pattern
from tiergate.llm.rows import attach_by_row, checkpoint, row_key
from tiergate.llm.surrogate_values import (
    generate_surrogate,
    interleave,
    format_like_mention,
)
from tiergate.llm.text import let, null_to_empty


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Replace personal data in `text` with surrogates, and list each mention's kind, in order, in `replaced`.

    With the same `key`, an entity gets the same surrogate in any corpus, barring collisions.
    The default key is a digest of all entities in the corpus. The key is visible in Spark query plans
    and the original values in the checkpoint directory, so treat both as being as sensitive as the input.

    Null text and text without personal data are unchanged. Duplicate rows get the same result,
    and all other columns pass through. Only documents that may contain mentions are shuffled.
    """
    text = null_to_empty("text")
    is_candidate = may_have_mentions(text)
    candidates = docs.where(is_candidate)
    clean_docs = docs.where(~is_candidate)
    scan_result = let(
        mention_pattern(text),
        lambda pattern: F.struct(
            pattern.alias("pattern"),
            F.regexp_extract_all(text, pattern, 0).alias("mentions"),
        ),
    )
    scanned = candidates.select(row_key().alias("key"), F.inline(F.array(scan_result)))
    matches = checkpoint(scanned.where(F.size("mentions") > 0).distinct(), "mentions")
    mentions = matches.select("key", F.posexplode("mentions").alias("at", "mention"))
    mentions = mentions.withColumn("entity", entity_of(F.col("mention")))
    surrogates = assign_surrogates(mentions.select("entity"), key)

    kind = F.col("entity.kind")
    change = F.struct(
        "at",
        kind,
        format_like_mention(F.col("mention"), kind, F.col("surrogate")).alias("text"),
    )
    with_surrogates = mentions.join(surrogates, "entity")
    changes = with_surrogates.groupBy("key").agg(
        F.sort_array(F.collect_list(change)).alias("changes")
    )
    joined, edit_col = attach_by_row(
        candidates, checkpoint(changes.join(matches.drop("mentions"), "key"), "changes")
    )
    edit = F.col(edit_col)
    rewritten_text = interleave(F.split(text, edit["pattern"]), edit["changes"]["text"])
    pseudonymized = joined.withColumns(
        {
            "text": F.when(edit.isNull(), F.col("text")).otherwise(rewritten_text),
            "replaced": F.coalesce(edit["changes"]["kind"], F.array()),
        }
    ).drop(edit_col)
    return pseudonymized.union(clean_docs.withColumn("replaced", F.array()))


def assign_surrogates(mentions: DataFrame, key: str | None) -> DataFrame:
    """Assign a `surrogate` to each distinct `entity`.

    Each attempt generates a candidate for every pending entity, rejecting real entities and values that are
    already assigned. If several entities get the same candidate, the smallest keeps it and the rest retry.
    """
    entities = checkpoint(mentions.select("entity").distinct(), "entities")
    hmac_key = (_fingerprint_entities(entities) if key is None else key).encode()
    kind = F.col("entity.kind")
    surrogate_entity = F.struct(kind, F.col("surrogate").alias("value"))
    surrogate = F.explode(
        F.array(generate_surrogate(F.col("entity"), hmac_key, F.col("attempt")))
    ).alias("surrogate")
    reserved = entities.where(kind != "given_name").select(
        F.col("entity").alias("taken")
    )
    pending, assigned = entities, None
    for attempt in count():
        candidates = pending.withColumn("attempt", F.lit(attempt)).select(
            "entity", surrogate
        )
        valid = candidates.join(
            reserved, surrogate_entity == F.col("taken"), "left_anti"
        )
        accepted = (
            valid.groupBy(kind, "surrogate")
            .agg(F.min("entity").alias("entity"))
            .select("entity", "surrogate")
        )
        accepted = checkpoint(accepted, "surrogates")
        assigned = accepted if assigned is None else assigned.union(accepted)
        pending = checkpoint(pending.join(accepted, "entity", "left_anti"), "waiting")
        if pending.isEmpty():
            return assigned
        reserved = reserved.union(accepted.select(surrogate_entity))


def _fingerprint_entities(entities: DataFrame) -> str:
    return repr(
        tuple(
            entities.agg(
                *[F.bit_xor(F.xxhash64(F.lit(salt), "entity")) for salt in range(4)]
            ).first()
        )
    )
