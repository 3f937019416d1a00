"""Set similarity over interaction logs, as Spark DataFrame transformations.

From any table of (item, member) events the package counts activity, builds each
item's distinct member set, compresses sets into mergeable MinHash signatures,
scores exact and estimated Jaccard distances, finds similar items and assigns
items to the nearest of a given set of cluster centers. It also counts words in
text. Every operator takes and returns DataFrames built from Spark's own
expressions, so the same code runs in local mode and on a cluster.
"""

from setlens.functions.hashing import COMPAT, HashFamily, wide_family

__all__ = ["COMPAT", "HashFamily", "wide_family"]
