"""Absorbing Markov-chain view of the claim workflow.

Moves between consecutive statuses of each claim are counted with a
partially aggregated group-by over the whole log. The resulting count matrix
has one row and column per distinct status, so it is bounded by the status
vocabulary, not by the data; it is solved as one small linear system in a
single grouped pandas task (``applyInPandas`` on one group).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.rules import TERMINAL_CATEGORIES
from claimlens.operators import sequencing as seq
from claimlens.operators.facts import STEP_TIEBREAK

ABSORPTION_FLOOR = 1e-12
CERTAIN = 1 - 1e-9


def status_moves(steps: DataFrame, **seq_options) -> DataFrame:
    """Counts of moves between consecutive statuses (lower-cased, trimmed) of each claim.

    Rows without a claim id or category are dropped first; the remaining rows
    keep the steps' order (time, then the fixed tie-breakers).
    """
    kept = steps.filter(F.col("claim_id").isNotNull() & F.col("status_category").isNotNull())
    ordered = seq.sequence_within(kept, "claim_id", "transition_ts", STEP_TIEBREAK, carry="status_category", **seq_options)
    return (ordered.filter(F.col(seq.SEQ) > 1)
            .groupBy(F.lower(F.trim(seq.PREV_VALUE)).alias("from_state"), F.lower(F.trim("status_category")).alias("to_state"))
            .agg(F.count(F.lit(1)).alias("moves")))


def _solve(moves: pd.DataFrame):
    """Transient states, absorbing states, absorption matrix B and expected moves t."""
    terminal = set(TERMINAL_CATEGORIES)
    states = sorted(set(moves["from_state"]) | set(moves["to_state"]))
    live = moves[~moves["from_state"].isin(terminal)]
    has_out = set(live["from_state"])
    transient = [s for s in states if s in has_out and s not in terminal]
    absorbing = [s for s in states if s not in transient]
    ti = {s: i for i, s in enumerate(transient)}
    ai = {s: i for i, s in enumerate(absorbing)}
    q = np.zeros((len(transient), len(transient)))
    r = np.zeros((len(transient), len(absorbing)))
    totals = live.groupby("from_state")["moves"].sum()
    for row in live.itertuples(index=False):
        p = row.moves / totals[row.from_state]
        if row.to_state in ti:
            q[ti[row.from_state], ti[row.to_state]] += p
        else:
            r[ti[row.from_state], ai[row.to_state]] += p
    # Only states that can reach absorption get a non-singular system.
    reach = set()
    frontier = [s for s in transient if r[ti[s]].sum() > 0]
    reach.update(frontier)
    while frontier:
        nxt = [s for s in transient if s not in reach and any(q[ti[s], ti[f]] > 0 for f in frontier)]
        reach.update(nxt)
        frontier = nxt
    idx = [ti[s] for s in transient if s in reach]
    b = np.zeros((len(transient), len(absorbing)))
    if idx:
        sub = np.eye(len(idx)) - q[np.ix_(idx, idx)]
        b[idx] = np.linalg.solve(sub, r[idx])
    certain = [ti[s] for s in transient if b[ti[s]].sum() >= CERTAIN]
    t = np.full(len(transient), np.nan)
    if certain:
        sub = np.eye(len(certain)) - q[np.ix_(certain, certain)]
        t[certain] = np.linalg.solve(sub, np.ones(len(certain)))
    return transient, absorbing, b, t


def _absorption(pdf: pd.DataFrame) -> pd.DataFrame:
    transient, absorbing, b, _ = _solve(pdf)
    rows = [(s, a, float(b[i, j])) for i, s in enumerate(transient) for j, a in enumerate(absorbing)
            if b[i, j] > ABSORPTION_FLOOR]
    return pd.DataFrame(rows, columns=["from_state", "absorbing_state", "probability"])


def _expected(pdf: pd.DataFrame) -> pd.DataFrame:
    transient, _, _, t = _solve(pdf)
    return pd.DataFrame({"from_state": transient,
                         "expected_moves": [None if np.isnan(v) else float(v) for v in t]})


def _one_group(moves: DataFrame) -> DataFrame:
    return moves.withColumn("_chain", F.lit(0)).groupBy("_chain")


def absorption_probabilities(moves: DataFrame) -> DataFrame:
    """From each transient state, the probability of ending in each absorbing state."""
    return _one_group(moves).applyInPandas(
        lambda pdf: _absorption(pdf.drop(columns=["_chain"])),
        "from_state string, absorbing_state string, probability double")


def expected_steps_to_terminal(moves: DataFrame) -> DataFrame:
    """From each transient state, the expected number of moves until absorption."""
    return _one_group(moves).applyInPandas(
        lambda pdf: _expected(pdf.drop(columns=["_chain"])),
        "from_state string, expected_moves double")
