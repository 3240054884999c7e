"""A keyed permutation of short symbol sequences, implemented as a column expression.

Uses an alternating Feistel network with symbol-wise addition (Bellare, Rogaway and Spies, 2010) and SHA-512 as the
round function. Each position has its own radix, so the permutation is format-preserving without cycle walking.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.expressions import large_literal, let

N_ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an integer array. Each input and output element is less than its position's radix."""

    def apply_round(state: Column, round_number: Column, moduli: Column) -> Column:
        """Shift the symbols at even or odd positions by offsets derived from the key and the remaining symbols."""
        fixed_half = F.filter(
            state, lambda _, index: index % 2 != round_number % 2
        ).cast("array<string>")

        def shift_symbol(symbol: Column, index: Column) -> Column:
            message = F.concat_ws(
                ":",
                key,
                *(part.cast("string") for part in (F.size(state), round_number, index)),
                fixed_half
            )
            offset = F.conv(F.substring(F.sha2(message, 512), 1, 12), 16, 10).cast(
                "bigint"
            )
            shifted = F.pmod(
                symbol - offset if inverse else symbol + offset, moduli[index]
            )
            return F.when(index % 2 == round_number % 2, shifted).otherwise(symbol)

        return F.transform(state, shift_symbol)

    def apply_rounds(moduli: Column) -> Column:
        rounds = large_literal(sorted(range(N_ROUNDS), reverse=inverse), "array<int>")
        return F.aggregate(
            rounds,
            symbols.cast("array<bigint>"),
            lambda state, n: apply_round(state, n, moduli),
        )

    return let(radices, apply_rounds)
