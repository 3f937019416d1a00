"""Near-duplicate grouping of texts."""

from setlens.operators.near_duplicates import near_duplicate_groups

BASE = " ".join(f"word{i}" for i in range(60))


def test_groups_exact_and_near_copies(spark):
    # made-up comment bodies for the test
    near = BASE.replace("word30", "changed")
    rows = [(1, BASE), (2, BASE.upper() + "!"), (3, near), (4, "something else entirely here"), (5, ""), (6, "   ")]
    got = {r["shout_id"]: (r["group_id"], r["group_size"]) for r in near_duplicate_groups(
        spark.createDataFrame(rows, "shout_id long, body string"), "shout_id", "body").collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}


def test_near_copies_among_similar_templates_are_all_found(spark):
    # made-up form letters: pairs near similarity 0.8, all others just under 0.7
    common = [f"common{i}" for i in range(84)]
    rows = []
    for pair in range(300):
        own = [f"own{pair}x{i}" for i in range(14)]
        rows.append((2 * pair, " ".join(common + own + [f"left{pair}x{i}" for i in range(5)])))
        rows.append((2 * pair + 1, " ".join(common + own + [f"right{pair}x{i}" for i in range(5)])))
    table = spark.createDataFrame(rows, "shout_id long, body string")
    got = near_duplicate_groups(table, "shout_id", "body", min_similarity=0.85).collect()
    together = {}
    for r in got:
        together.setdefault(r["group_id"], set()).add(r["shout_id"])
    assert all(len(g) == 2 and min(g) + 1 == max(g) and min(g) % 2 == 0 for g in together.values())
    assert len(together) >= 297


def test_components_of_a_long_chain(spark):
    from setlens.operators.components import connected_components

    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
