"""Near-duplicate vectors by an exact range join in a metric space.

On unit vectors a least cosine is a greatest distance.  A few pivots divide the vectors into cells, each
vector belonging to its nearest pivot.  A vector no further from the border of another cell than that
distance can have partners there and is copied to it; by the triangle inequality no other vector can.
Each cell of each label is then joined on its own, in blocks, so every vector meets all possible
partners and no pair is listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.blocks import dealt_to_blocks
from encore.llm.components import connected_components
from encore.llm.lineage import settle

PIVOTS = 16
STRIP_ROWS = 512
SLACK = 1e-9


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells_within_reach(units: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each unit vector, and for every pivot whether its cell is within ``reach``."""
    cosines = units @ pivots.T
    own = cosines.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[own]
    ahead = cosines[np.arange(len(units)), own][:, None] - cosines
    # A vector lies ``ahead / apart`` away from the plane between its pivot and another one.
    near = ahead <= (reach + SLACK) * apart + SLACK
    return own, near


def star_links(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same rows and columns of a block as all its links do, one for each of them."""
    row_left, column_left, links = linked.any(1), linked.any(0), []
    for start in np.flatnonzero(row_left):
        if not row_left[start]:
            continue
        row_left[start] = False
        rows = np.array([start])
        while len(rows):
            columns = np.flatnonzero(linked[rows].any(0) & column_left)
            column_left[columns] = False
            links += [(int(x), int(a[start])) for x in b[columns]]
            rows = np.flatnonzero(linked[:, columns].any(1) & row_left)
            row_left[rows] = False
            links += [(int(x), int(a[start])) for x in a[rows]]
    return links


def link_vectors(vectors: DataFrame, least_cosine: float = 0.93, pivots: int = PIVOTS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for rows (vec_id, embedding, label).

    Vectors of equal labels link from ``least_cosine`` on, computed in double precision.  Vectors that
    are NULL, empty, zero or hold NULL or non-finite parts link with nothing, nor do those without a
    label or of different lengths.  Identical vectors are joined once and count as often as they occur.
    """
    usable = (
        F.col("label").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select("vec_id", "embedding", "label", F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = settle(
        rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    # The pivots are a fixed number of vectors picked by a hash; any choice gives the same links.
    picked = distinct.orderBy(F.xxhash64("id"), "id").limit(pivots).select("embedding").toPandas()["embedding"]
    size = len(picked[0]) if len(picked) else 0
    centres = np.unique(unit_rows(picked[picked.map(len) == size]), axis=0) if size else np.zeros((0, 0))
    reach = math.sqrt(2 - 2 * least_cosine)

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["embedding"].map(len)
            for length, part in batch.groupby(lengths):
                if length == size:
                    own, near = cells_within_reach(unit_rows(part["embedding"]), centres, reach)
                else:  # vectors of another length only meet each other
                    own, near = np.zeros(len(part), dtype=int), np.ones((len(part), 1), dtype=bool)
                at, cell = np.nonzero(near)
                copies = part.iloc[at].assign(cell=cell, member=own[at] == cell)
                yield copies.assign(length=length)

    cells = distinct.mapInPandas(to_cells, distinct.schema.simpleString()[7:-1] + ",cell:int,member:boolean,length:int")
    group = ["label", "length", "cell"]

    def join(block: pd.DataFrame) -> pd.DataFrame:
        a, b = block[block["side"] == "a"], block[block["side"] == "b"]
        found = []
        if len(a) and len(b):
            units, a_ids, b_ids, copies = unit_rows(b["embedding"]), a["id"].to_numpy(), b["id"].to_numpy(), b["copies"].to_numpy()
            own = unit_rows(a["embedding"])
            for i in range(0, len(a), STRIP_ROWS):
                ids = a_ids[i : i + STRIP_ROWS]
                linked = (own[i : i + STRIP_ROWS] @ units.T >= least_cosine) & (ids[:, None] != b_ids)
                partners = linked @ copies
                found += [(int(x), int(n), None) for x, n in zip(ids, partners) if n]
                found += [(x, 0, y) for x, y in star_links(linked, ids, b_ids)]
        return pd.DataFrame(found, columns=["id", "links", "other"]).astype({"other": "Int64"})

    found = settle(
        dealt_to_blocks(cells, group, "id", "member")
        .groupBy(*group, "block_a", "block_b")
        .applyInPandas(join, "id long, links long, other long")
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("other IS NOT NULL").select("id", "other"))
    classes = (
        distinct.join(links, "id", "left")
        .join(components, "id", "left")
        .select(
            "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = rows.where("usable").join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
