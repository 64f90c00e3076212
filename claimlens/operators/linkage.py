"""Find claims made by the same person, with match probabilities learned from the data.

Claims are compared only if they share an email, a phone number, or a birth date with a
postcode. What a pair agrees in is one of a few hundred patterns; the model is fitted to
the number of pairs of each pattern, so fitting takes no time however many pairs there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.graph import connected_components

FIELDS = ("FirstName", "LastName", "BirthDate", "Email", "Phone", "Postcode")
#: What forms hold where a customer gave no email or phone number.
PLACEHOLDERS = {"Email": "none@example.com", "Phone": "05550000000"}
#: Two claims are compared if they agree in all fields of one of these.
BLOCKS = (("Email",), ("Phone",), ("BirthDate", "Postcode"))


def comparable(claimants: DataFrame) -> DataFrame:
    """Claim ids and fields without case, hyphens and white space; placeholders and empty text are null."""
    def plain(field: str) -> Column:
        if field == "BirthDate":
            return F.col(field)
        text = F.regexp_replace(F.lower(field), r"(?U)[\s-]+", "")
        return F.when(~text.isin("", PLACEHOLDERS.get(field, "")), text)
    return claimants.select("ClaimId", *(plain(f).alias(f) for f in FIELDS))


def candidate_pairs(claimants: DataFrame) -> DataFrame:
    """Each pair of claims that agrees in a block once, with whether each field agrees (null if either side lacks it)."""
    rows = comparable(claimants)
    whole = F.struct(*rows.columns)
    blocks = F.array(*(F.when(reduce(Column.__and__, (F.col(f).isNotNull() for f in block)),
                              F.struct(F.lit(i).alias("block"), F.concat_ws("|", *(F.col(f).cast("string") for f in block)).alias("value")))
                       for i, block in enumerate(BLOCKS)))
    keyed = rows.select(whole.alias("a"), F.explode(blocks).alias("key")).filter(F.col("key").isNotNull())
    pairs = keyed.join(keyed.withColumnRenamed("a", "b"), "key").filter("a.ClaimId < b.ClaimId")
    agreed = pairs.select(F.col("key.block").alias("block"), F.col("a.ClaimId").alias("claim_id_a"), F.col("b.ClaimId").alias("claim_id_b"),
                          *((F.col(f"a.{f}") == F.col(f"b.{f}")).alias(f) for f in FIELDS))
    # a pair that agrees in several blocks is taken from the first of them
    first = F.coalesce(*(F.when(reduce(Column.__and__, (F.col(f) for f in block)), F.lit(i)) for i, block in enumerate(BLOCKS)))
    return agreed.filter(F.col("block") == first).drop("block")


@dataclass
class MatchModel:
    """The share of matches, and how often each field agrees in matches and in other pairs."""

    share: float
    in_matches: dict[str, float]
    in_others: dict[str, float]

    def probability(self, agrees: dict[str, bool | None]) -> float:
        """How likely a pair with this pattern is a match."""
        match, other = (share * math.prod(p[f] if a else 1 - p[f] for f, a in agrees.items() if a is not None)
                        for share, p in ((self.share, self.in_matches), (1 - self.share, self.in_others)))
        return match / (match + other) if match + other else 0.0


def fit_matches(patterns: list[tuple[dict[str, bool | None], int]], rounds: int = 25) -> MatchModel:
    """Fit the mixture by expectation maximisation to patterns of agreement with their numbers of pairs."""
    model = MatchModel(0.5, dict.fromkeys(FIELDS, 0.9), dict.fromkeys(FIELDS, 0.1))
    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        weighed = [(agrees, n * (p := model.probability(agrees)), n * (1 - p)) for agrees, n in patterns]

        def rates(side: int, before: dict[str, float]) -> dict[str, float]:
            out = {}
            for field in FIELDS:
                known = math.fsum(w[side] for w in weighed if w[0][field] is not None)
                out[field] = math.fsum(w[side] for w in weighed if w[0][field]) / known if known else before[field]
            return out
        model = MatchModel(math.fsum(w[1] for w in weighed) / total, rates(1, model.in_matches), rates(2, model.in_others))
    return model


def linked_claimants(pairs: DataFrame) -> tuple[DataFrame, MatchModel]:
    """``candidate_pairs`` with their ``match_probability``, and the model; at most 3 ** 6 patterns reach the driver."""
    patterns = [({f: row[f] for f in FIELDS}, row["count"]) for row in pairs.groupBy(*FIELDS).count().collect()]
    patterns.sort(key=lambda p: str(p[0]))  # sums do not depend on the order of arrival
    model = fit_matches(patterns)
    code = F.concat(*(F.coalesce(F.col(f).cast("string"), F.lit("-")) for f in FIELDS))
    known = {"".join("-" if a is None else str(a).lower() for a in agrees.values()): model.probability(agrees) for agrees, _ in patterns}
    found = F.try_element_at(F.create_map(*(F.lit(x) for item in known.items() for x in item)), code) if known else F.lit(None)
    return pairs.select("claim_id_a", "claim_id_b", found.cast("double").alias("match_probability")), model


def claimant_groups(pairs: DataFrame, least: float = 0.9) -> DataFrame:
    """Claims joined by pairs of at least this probability, with the group's smallest claim id."""
    return connected_components(pairs.filter(F.col("match_probability") >= least), "claim_id_a", "claim_id_b").select(
        F.col("node").alias("claim_id"), F.col("component").alias("group_id"))
