"""Hash families for MinHash signatures.

A family maps a member (any value, hashed as its text) to ``n_slots`` integer
values; an item's signature holds, per slot, the minimum over its members.

* ``COMPAT`` is the classic 20-slot family over Java's ``String.hashCode``:
  ``x = |hashCode(m)|`` (the minimum int stays negative, as Java's ``abs``
  leaves it) and slot ``i`` is ``((a_i * x + b_i) % 1009) % 1000`` with ``%``
  keeping the dividend's sign. Every slot depends only on ``x % 1009``, so the
  family has at most 1,009 distinct members and its estimates saturate on large
  sets; it exists to reproduce signatures computed with that scheme.
* ``wide_family(n)`` uses ``n`` independent 64-bit ``xxhash64`` functions of the
  member text and stays close to exact Jaccard on large sets.

Both are plain Spark expressions: they run inside whole-stage code generation
and never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Slot multipliers a_i: the first 20 primes.
COMPAT_MULTIPLIERS = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43, 47, 53, 59, 61, 67, 71)
# Slot offsets b_i: primes 21 to 40.
COMPAT_OFFSETS = (73, 79, 83, 89, 97, 101, 103, 107, 109, 113, 127, 131, 137, 139, 149, 151, 157, 163, 167, 173)
# Inner prime modulus and outer range of the classic family.
COMPAT_PRIME = 1009
COMPAT_RANGE = 1000

def java_string_hash(member: Column) -> Column:
    """Java's ``String.hashCode`` of the member text, as INT.

    It folds ``h = 31*h + unit`` over the UTF-16 code units with 32-bit
    wrapping. ``reflect`` calls the JVM's own implementation, which is several
    times faster than folding the code units with higher-order functions.
    """
    return F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), member.cast("string")).cast("int")


def java_string_hash_fold(member: Column) -> Column:
    """The same hash as :func:`java_string_hash`, written as an explicit fold.

    The text is encoded as UTF-16BE, split into 4-hex-digit code units and
    folded modulo 2^32. It is slower, and kept as an independent statement of
    the rule that tests check the fast path against.
    """
    units = F.regexp_extract_all(F.hex(F.encode(member.cast("string"), "UTF-16BE")), F.lit("(....)"), 1)
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: (h * 31 + F.conv(u, 16, 10).cast("bigint")) % 4294967296,
    )
    return F.when(folded >= 2**31, folded - 2**32).otherwise(folded).cast("int")


def compat_base(member: Column) -> Column:
    """``x``: the absolute value of the Java hash, widened to BIGINT.

    Java's ``Math.abs`` leaves ``Integer.MIN_VALUE`` unchanged, so that one
    hash stays at -2^31 and its slot values come out negative. Folding
    ``|h|`` into the signed 32-bit range does exactly that while naming the
    hash once, so it is computed once per row.
    """
    a = F.abs(java_string_hash(member).cast("bigint"))
    return (a + 2**31) % 2**32 - 2**31


def compat_slot(i: int, x: Column) -> Column:
    return ((F.lit(COMPAT_MULTIPLIERS[i]).cast("bigint") * x + COMPAT_OFFSETS[i]) % COMPAT_PRIME) % COMPAT_RANGE


def wide_slot(i, seed: int, member: Column) -> Column:
    """Slot ``i`` of the wide family; ``i`` may be an int or a BIGINT column."""
    index = F.lit(seed * 1_000_003 + i) if isinstance(i, int) else F.lit(seed * 1_000_003) + i
    return F.xxhash64(index.cast("bigint"), member)


@dataclass(frozen=True)
class HashFamily:
    """A MinHash family: a name, a slot count and per-slot hash expressions.

    ``base`` is computed once per row; ``slot`` derives each slot value from
    it, so the expensive part of a hash is never repeated per slot.
    """

    name: str
    n_slots: int
    seed: int = 0

    def base(self, member: Column) -> Column:
        if self.name == "compat":
            return compat_base(member)
        return member.cast("string")

    def slot(self, i: int, base: Column) -> Column:
        if self.name == "compat":
            return compat_slot(i, base)
        return wide_slot(i, self.seed, base)

    def slots(self, base: Column) -> list[Column]:
        return [self.slot(i, base) for i in range(self.n_slots)]

    @property
    def metadata(self) -> dict:
        return {"setlens.family": self.name, "setlens.slots": self.n_slots, "setlens.seed": self.seed}


COMPAT = HashFamily("compat", 20)


def wide_family(n_slots: int = 128, seed: int = 0) -> HashFamily:
    """A family of ``n_slots`` independent 64-bit hashes, for accurate estimates."""
    if n_slots < 1:
        raise ValueError("a hash family needs at least one slot")
    return HashFamily("wide", n_slots, seed)


def family_of(df, column: str) -> tuple | None:
    """The (name, slots, seed) recorded on a signature column, if any."""
    md = df.schema[column].metadata
    if "setlens.family" not in md:
        return None
    return (md["setlens.family"], md["setlens.slots"], md.get("setlens.seed", 0))


def check_same_family(frames_and_columns) -> None:
    """Refuse to merge or compare signatures of different families."""
    seen = {family_of(df, c) for df, c in frames_and_columns} - {None}
    if len(seen) > 1:
        raise ValueError(f"signatures come from different hash families: {sorted(seen)}")
