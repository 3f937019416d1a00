"""DuckDB statements of what the queries return, and their shared pieces.

The statements run over views named like the tables and serve as independent
specifications that the tests compare the Spark queries with.
``JAVA_HASH`` is Java's ``String.hashCode`` written in SQL: code points above
U+FFFF are expanded into their two UTF-16 surrogates, and the fold runs
modulo 2^32 before being read back as a signed 32-bit value.
"""

from __future__ import annotations

from setlens.functions.hashing import COMPAT_MULTIPLIERS, COMPAT_OFFSETS, COMPAT_PRIME, COMPAT_RANGE


def java_hash_sql(col: str) -> str:
    cp = f"unicode(substr({col}, i, 1))"
    units = (
        f"flatten(list_transform(range(1, length({col}) + 1), lambda i: CASE WHEN {cp} > 65535 "
        f"THEN [55296 + (({cp} - 65536) >> 10), 56320 + (({cp} - 65536) & 1023)] ELSE [{cp}] END))"
    )
    return f"list_reduce([0::BIGINT] || {units}, lambda h, u: (h * 31 + u) % 4294967296)"


def compat_x_sql(hh: str) -> str:
    """``x`` of the classic family from the unsigned fold ``hh``."""
    return (
        f"CASE WHEN {hh} < 2147483648 THEN {hh} WHEN {hh} > 2147483648 THEN 4294967296 - {hh} "
        f"ELSE -2147483648 END"
    )


def compat_slots_sql(x: str) -> str:
    """The 20 slot values of ``x`` as a DuckDB list, in slot order."""
    slots = [f"(({a} * {x} + {b}) % {COMPAT_PRIME}) % {COMPAT_RANGE}" for a, b in zip(COMPAT_MULTIPLIERS, COMPAT_OFFSETS)]
    return "[" + ", ".join(slots) + "]"


def hashed_members_sql(source: str, member: str) -> str:
    """``m, hashes`` for the distinct non-null values of ``member`` in ``source``."""
    return (
        f"(SELECT m, {compat_slots_sql('x')} AS hashes FROM (SELECT m, {compat_x_sql('hh')} AS x FROM "
        f"(SELECT m, {java_hash_sql('m')} AS hh FROM "
        f"(SELECT DISTINCT {member} AS m FROM {source} WHERE {member} IS NOT NULL))))"
    )


def signatures_sql(edges: str, item: str, member: str) -> str:
    """``item, signature``: slot-wise minima over an edge relation."""
    mins = ", ".join(f"min(hashes[{i + 1}])" for i in range(20))
    return (
        f"(SELECT e.{item} AS {item}, [{mins}] AS signature FROM (SELECT DISTINCT {item}, {member} FROM {edges} "
        f"WHERE {item} IS NOT NULL AND {member} IS NOT NULL) e JOIN {hashed_members_sql(edges, member)} h "
        f"ON e.{member} = h.m GROUP BY e.{item})"
    )


def equal_slots_sql(a: str, b: str) -> str:
    return f"len(list_filter(range(1, len({a}) + 1), lambda i: {a}[i] = {b}[i]))"


def overlap_sql(edges: str, item: str, member: str, target: str) -> str:
    """``item, n_common, n_union, distance`` to one target."""
    t = target.replace("'", "''")
    return f"""(WITH e AS (SELECT DISTINCT {item}, {member} FROM {edges} WHERE {item} IS NOT NULL AND {member} IS NOT NULL),
 t AS (SELECT {member} AS tm FROM e WHERE {item} = '{t}'),
 nt AS (SELECT count(*) AS n FROM t),
 s AS (SELECT e.{item} AS {item}, count(*) AS na, count(t.tm) AS c FROM e LEFT JOIN t ON e.{member} = t.tm GROUP BY e.{item})
 SELECT {item}, c::BIGINT AS n_common, (na + nt.n - c)::BIGINT AS n_union,
   1 - c::DOUBLE / (na + nt.n - c)::DOUBLE AS distance FROM s, nt)"""


def minhash_to_target_sql(edges: str, item: str, member: str, target: str) -> str:
    t = target.replace("'", "''")
    sig = signatures_sql(edges, item, member)
    return f"""(WITH s AS {sig}, t AS (SELECT signature AS ts FROM s WHERE {item} = '{t}')
 SELECT s.{item} AS {item}, 1 - {equal_slots_sql('s.signature', 't.ts')}::DOUBLE / 20 AS distance FROM s, t)"""


def parsed_lines_sql(lines: str) -> str:
    """``file_name, line_no, line, f`` with trailing empty fields dropped."""
    return (
        f"(SELECT file_name, line_no, line, CASE WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f FROM {lines})"
    )


def accepted_plays_sql(lines: str) -> str:
    return f"(SELECT file_name, line_no, f[1] AS user_id, f[4] AS artist_name FROM {parsed_lines_sql(lines)} WHERE len(f) >= 4)"


def centers_sql(lines: str) -> str:
    """``cluster_id, members`` of a center file table."""
    return f"""(WITH p AS (SELECT line_no, CASE WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(line, ','), ',') END AS f FROM {lines} WHERE line_no > 1 AND line <> ''),
 q AS (SELECT line_no, f[1] AS cluster_id, CASE WHEN len(f) = 1 THEN f ELSE f[2:] END AS members FROM p WHERE len(f) > 0)
 SELECT cluster_id, arg_max(members, line_no) AS members FROM q GROUP BY cluster_id)"""
