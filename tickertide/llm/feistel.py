"""A keyed Feistel permutation of mixed-radix numbers, as a Spark expression.

A number is an array of digits, each with its own radix. The rounds alternate between its two
halves, adding a keyed hash of one half to every digit of the other, modulo the digit's radix.
Each round can be inverted by subtraction, so the mapping is a bijection on numbers with the same radices.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def digit(value: Column, radix: Column | int) -> Column:
    """Build one digit of a mixed-radix number, where ``0 <= value < radix``."""
    return F.struct(
        value.cast("long").alias("value"), F.lit(radix).cast("long").alias("radix")
    )


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation keyed by ``secret``. Set ``inverse`` to get the inverse permutation."""

    secret: str = field(repr=False)
    inverse: bool = False

    def __call__(self, digits: Column, tweak: Column | str) -> Column:
        """Return the permuted values of a ``digit`` array. Each ``tweak`` selects an independent permutation."""
        key = F.lit(hashlib.sha256(self.secret.encode()).hexdigest())
        rounds = range(_ROUNDS - 1, -1, -1) if self.inverse else range(_ROUNDS)

        def apply_round(state: Column, round_no: Column) -> Column:
            def in_active_half(index: Column) -> Column:
                return (index * 2 < F.size(state)) == (round_no % 2 == 0)

            def shift_digit(digest: Column, old: Column, index: Column) -> Column:
                shift = F.pmod(F.xxhash64(index, digest), old["radix"])
                new = F.pmod(
                    old["value"] + (-shift if self.inverse else shift), old["radix"]
                )
                return F.when(
                    in_active_half(index), digit(new, old["radix"])
                ).otherwise(old)

            other_half = F.filter(state["value"], lambda _, i: ~in_active_half(i)).cast(
                "array<string>"
            )
            radices = state["radix"].cast("array<string>")
            keyed_hash = F.sha2(
                F.concat_ws(",", key, F.lit(tweak), radices, round_no, other_half, key),
                256,
            )
            return let(
                keyed_hash,
                lambda digest: F.transform(
                    state, lambda old, i: shift_digit(digest, old, i)
                ),
            )

        initial_state = digits.cast("array<struct<value: long, radix: long>>")
        return F.aggregate(F.lit(list(rounds)), initial_state, apply_round)["value"]
