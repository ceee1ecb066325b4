"""Scoring of logged rock-paper-scissors moves (0 rock, 1 paper, 2 scissors)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_move(move: Column) -> Column:
    return move.between(0, 2)


def round_outcome(left: Column, right: Column) -> Column:
    """+1 when the left move beats the right one, -1 when it loses, 0 on a tie; NULL if a move is
    missing or outside 0-2. Each move beats the one just below it, cyclically."""
    return F.when(valid_move(left) & valid_move(right), F.pmod(left - right + 1, F.lit(3)) - 1).cast("int")


def counter_move(move: Column) -> Column:
    """The move that beats ``move``."""
    return F.pmod(move + 1, F.lit(3)).cast("int")
