"""Nearest neighbours by Euclidean distance, with disk use in proportion to the rows.

Known rows are grouped into cells around k-means centres. A query's nearest cell bounds the distance
to its last neighbour, and it goes on to the cells whose border and radius let them lie within the
bound (Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce", 2012). The
approximate search keeps to a number of the nearest cells. In many dimensions either search needs
many cells per query, so queries are not copied to them: they stay in bounded tiles while the cells
are read past them. Tasks compare by matrix products and emit just the best few rows per query.

Both sides have a ``vector`` and a ``space`` number, and only rows of the same space are compared.
A known row may list several ``spaces`` instead, and is then stored once for all of them.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_set,
    dense_rank,
    explode,
    flatten,
    floor,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from touchline.functions.batches import (
    Batch,
    column_to_numpy,
    list_column_to_matrix,
    flatten_list_column,
    matrix_to_list_array,
)
from touchline.functions.frames import extend_schema
from touchline.operators.joins import (
    MAX_BROADCAST_ROWS,
    apply_in_tiles,
    broadcast_if_small,
)
from touchline.operators.ordering import top_n_per_group
from touchline.operators.sweeps import pack_blocks, sweep
from touchline.workspace import materialize

# Turns stored vectors into those of the space with a given number.
PreprocessFn = Callable[[int, np.ndarray], np.ndarray]

# Every task gets a copy of the centres, so their number is bounded whatever the size of the data.
MAX_CELLS = 32_768

# Rough centres serve as well as converged ones.
_CENTRING_PASSES = 2

# Squared distances are compared at this many decimals, so that rounding noise cannot break a tie.
_DECIMALS = 6
_TIE = 2 * 10.0**-_DECIMALS

# The number of distances that a task holds in memory at a time.
_CHUNK = 1 << 19

# So many queries times known rows give a product that stays in the processor's cache.
_SCREENED_QUERIES = 512
_SCREENED_ROWS = 256

# Queries are copied to the cells they probe only while that makes this many copies per known row.
_MAX_COPIES = 4

# Several tiles per core even out the tasks. Each tile reads all known rows, though, so a full one
# is cut into a few parts at most.
_TILES_PER_CORE = 4
_PARTS_PER_TILE = 8


@dataclass(frozen=True)
class NeighbourSearch:
    """How many neighbours to find, and how thoroughly.

    Cells have about ``cell_rows`` rows, or the square root of all rows if that is more, and are
    stored in blocks of about ``block_rows``. If ``exact``, a query searches every cell that could
    hold one of its neighbours. If not, it keeps to its ``probes`` nearest cells, and the probes
    are first raised until they reach ``min_recall`` of the true neighbours of ``audit_queries``
    sampled queries, which are compared with all rows.
    """

    count: int = 5
    probes: int = 1
    exact: bool = True
    cell_rows: int = 4096
    block_rows: int = 32_768
    seed: int = 47
    min_recall: float = 0.95
    audit_queries: int = 512

    def centres(self, known: DataFrame, size: int, width: int) -> np.ndarray:
        """The cell centres for about ``size`` known rows per space."""
        cells = min(math.ceil(size / self.cell_rows), math.isqrt(size), MAX_CELLS)
        if cells < 2:
            return np.zeros((1, width))
        points = known.select("vector")
        seeds = points.orderBy(xxhash64(lit(self.seed), "vector")).limit(cells)
        centres = list_column_to_matrix(seeds.toArrow(), "vector").copy()
        for _ in range(_CENTRING_PASSES):
            placed = points.mapInArrow(
                partial(_place, centres), extend_schema(points, "cell int")
            )
            values = placed.select("cell", posexplode("vector").alias("place", "value"))
            cell, place, mean = (
                values.groupBy("cell", "place").avg("value").toArrow().columns
            )
            centres[cell, place] = mean
        return centres

    def drop_surplus_copies(
        self, known: DataFrame, values: Sequence[str], leading_key: str
    ) -> DataFrame:
        """Of rows with equal ``values``, keep those that can win a tie; the rest are never found.

        One more than ``count`` values of the leading key are kept, as a query may rule one out.
        Only rows with a frequent hash are shuffled, unless such hashes are too many to broadcast.
        """
        lot, most = xxhash64(*values), self.count + 1
        # The hash goes first so that sorting seldom has to compare the values themselves.
        place = dense_rank().over(Window.partitionBy(lot, *values).orderBy(leading_key))

        def thinned(rows: DataFrame) -> DataFrame:
            return (
                rows.withColumn("_place", place)
                .filter(col("_place") <= most)
                .drop("_place")
            )

        counts = known.groupBy(lot.alias("_lot")).count()
        frequent = materialize(counts.filter(col("count") > most).select("_lot"))
        if frequent.count() > MAX_BROADCAST_ROWS:
            return thinned(known)
        rare, crowded = (
            known.join(broadcast(frequent), lot == col("_lot"), how)
            for how in ("anti", "semi")
        )
        return rare.unionByName(thinned(crowded))

    def nearest(
        self,
        queries: DataFrame,
        query_keys: Sequence[str],
        known: DataFrame,
        known_keys: Sequence[str],
        centres: np.ndarray,
        differing: str | None = None,
        prepare: PreprocessFn = lambda space, vectors: vectors,
    ) -> DataFrame:
        """Each query's neighbours as ``neighbour_<key>``, with their ``rank`` and ``distance``.

        Ties go to the smaller ``known_keys``. Rows equal in the key ``differing`` never match.
        ``prepare`` applies to the known rows only.
        """
        blocks, cells = self._index(known, known_keys, centres, prepare)
        names = [f"neighbour_{key}" for key in known_keys]
        identified = ", ".join(
            f"neighbour_{key} {dict(known.dtypes)[key]}" for key in known_keys
        )
        measures = f"{identified}, nearness double, distance double"
        found = extend_schema(queries.select(*query_keys), measures)
        match = partial(self._match, query_keys, known_keys, differing)

        def routed(asking: DataFrame, probes: int) -> DataFrame:
            listing = extend_schema(asking, "block array<int>")
            return materialize(asking.mapInArrow(partial(cells.route, probes), listing))

        def visit(asking: DataFrame, work: Callable, schema: StructType) -> DataFrame:
            visits = asking.withColumn("block", explode("block"))
            work = cells.by_space(work)
            return apply_in_tiles(
                visits, blocks.drop("page"), ["block"], query_keys, work, schema
            )

        def best(matches: DataFrame) -> DataFrame:
            ranked = top_n_per_group(
                matches, query_keys, ["nearness", *names], self.count
            )
            return ranked.drop("nearness")

        unbounded = queries.select(
            "space", *query_keys, "vector", lit(math.inf).alias("bound")
        )
        if len(centres) <= self.probes:
            return best(visit(routed(unbounded, self.probes), match, found))
        homed = routed(unbounded, 1)
        unbounded = homed.drop("block")
        sizes = dict(homed.groupBy("space").count().collect())
        if not sizes:
            return best(visit(homed, match, found))
        probes = len(centres)
        if not self.exact:
            probes = self._enough_probes(
                unbounded, query_keys, blocks, cells, differing
            )
            if sum(sizes.values()) * probes <= _MAX_COPIES * cells.rows:
                return best(visit(routed(unbounded, probes), match, found))

        bounded = visit(
            homed.withColumn("block", F.slice("block", 1, 1)),
            partial(self._bound, cells, probes, differing),
            extend_schema(
                unbounded.drop("bound"), "bound double, home int, farthest double"
            ),
        )
        tiles = _tiles(bounded, query_keys, sizes, 2 * self.block_rows)
        pages = pack_blocks(
            blocks, col("page"), math.ceil(cells.rows / self.block_rows)
        )
        search = partial(self._search, cells, query_keys, known_keys, differing)
        return best(sweep(tiles, pages, search, found))

    def _index(
        self,
        known: DataFrame,
        keys: Sequence[str],
        centres: np.ndarray,
        prepare: PreprocessFn,
    ) -> tuple[DataFrame, "_Cells"]:
        """The known rows, each in a ``block`` of its cell, and the description of the cells.

        No cell's first block is empty. Small blocks share a ``page`` of about ``block_rows``.
        """
        spaces = col("spaces") if "spaces" in known.columns else array("space")
        rows = known.select(*keys, "vector", spaces.cast("array<int>").alias("spaces"))
        schema = extend_schema(rows.drop("spaces"), "spaces array<int>, cell int")
        placed = materialize(
            rows.mapInArrow(partial(_assign_cells_by_space, centres, prepare), schema)
        )
        lot = xxhash64(*keys)
        sizes = placed.groupBy("cell").agg(
            F.count("*").alias("rows"),
            ceil(F.count("*") / self.block_rows).alias("blocks"),
            F.min(lot).alias("first_lot"),
            array_distinct(flatten(collect_set("spaces"))).alias("spaces"),
        )
        table = sizes.toArrow().sort_by("cell")
        for first, name in (("first_block", "blocks"), ("first_row", "rows")):
            counts = column_to_numpy(table, name)
            table = table.append_column(first, pa.array(np.cumsum(counts) - counts))
        layout = known.sparkSession.createDataFrame(table.drop_columns("spaces"))
        part = when(lot == col("first_lot"), 0).otherwise(pmod(lot, "blocks"))
        start = col("first_row") + part * floor(col("rows") / col("blocks"))
        dealt = placed.join(broadcast_if_small(layout, len(table)), "cell").select(
            *rows.columns,
            (col("first_block") + part).cast("int").alias("block"),
            floor(start / self.block_rows).cast("int").alias("page"),
        )
        return dealt, _Cells(centres, table, prepare)

    def _enough_probes(
        self,
        queries: DataFrame,
        keys: Sequence[str],
        blocks: DataFrame,
        cells: "_Cells",
        differing: str | None,
    ) -> int:
        """The fewest probes, from ``probes`` up, that give a sample of queries ``min_recall``."""
        lot = xxhash64(lit(self.seed), "space", *keys)
        sample = queries.orderBy(lot).limit(self.audit_queries).toArrow()
        compare = partial(cells.compare, sample, self.count, differing)
        matches = blocks.mapInArrow(compare, "query long, nearness double, probes long")
        true = top_n_per_group(
            matches, ["query"], ["nearness", "probes"], self.count
        ).toArrow()
        if not len(true):
            return self.probes
        needed = np.quantile(
            column_to_numpy(true, "probes"), self.min_recall, method="inverted_cdf"
        )
        return max(int(needed), self.probes)

    def _match(
        self,
        query_keys: Sequence[str],
        known_keys: Sequence[str],
        differing: str | None,
        queries: pa.Table,
        known: pa.Table,
    ) -> pa.Table:
        known = known.sort_by([(key, "ascending") for key in known_keys])
        query, neighbour, _, squared = _find_k_nearest(
            queries, known, self.count, differing
        )
        return pa.table(
            {key: queries[key].take(query) for key in query_keys}
            | {f"neighbour_{key}": known[key].take(neighbour) for key in known_keys}
            | {"nearness": squared.round(_DECIMALS), "distance": np.sqrt(squared)}
        )

    def _bound(
        self,
        cells: "_Cells",
        probes: int,
        differing: str | None,
        queries: pa.Table,
        known: pa.Table,
    ) -> pa.Table:
        """Queries with the ``bound`` that a block of their ``home`` cell sets, and the squared
        distance to the ``farthest`` centre that they may probe."""
        query, _, place, squared = _find_k_nearest(
            queries, known, self.count, differing
        )
        bounds = np.full(len(queries), np.inf)
        last = place == self.count - 1
        bounds[query[last]] = squared[last].round(_DECIMALS)
        return (
            queries.drop_columns(["bound", "block", "_tile"])
            .append_column("bound", pa.array(bounds))
            .append_column(
                "home", pa.array(cells.of_blocks(column_to_numpy(queries, "block")))
            )
            .append_column("farthest", pa.array(cells.farthest(queries, probes)))
        )

    def _search(
        self,
        cells: "_Cells",
        query_keys: Sequence[str],
        known_keys: Sequence[str],
        differing: str | None,
        queries: pa.Table,
        pages: Iterator[pa.Table],
    ) -> list[pa.RecordBatch]:
        """The best matches of a tile of bounded queries, whose bounds tighten block by block."""
        vectors = list_column_to_matrix(queries, "vector")
        bounds = column_to_numpy(queries, "bound").copy()
        best = np.full((len(queries), self.count), np.inf)
        order = ["_query", "nearness", *(f"neighbour_{key}" for key in known_keys)]

        def trimmed(parts: list[pa.Table]) -> pa.Table:
            every = pa.concat_tables(parts).combine_chunks()
            within = (
                column_to_numpy(every, "nearness")
                <= bounds[column_to_numpy(every, "_query")]
            )
            ranked = every.filter(within).sort_by(
                [(name, "ascending") for name in order]
            )
            return ranked.filter(
                _positions_within_groups(column_to_numpy(ranked, "_query")) < self.count
            )

        found, added = [], 0
        for block, rows in cells.in_reach(queries, bounds, pages):
            rows = rows[
                _may_have_neighbour_within_bound(
                    vectors[rows], bounds[rows], list_column_to_matrix(block, "vector")
                )
            ]
            if not len(rows):
                continue
            asked = pa.table(
                {key: queries[key].take(rows) for key in query_keys}
                | {
                    "_query": rows,
                    "vector": matrix_to_list_array(vectors[rows]),
                    "bound": bounds[rows],
                }
            )
            matches = self._match(
                ["_query", *query_keys], known_keys, differing, asked, block
            )
            query = column_to_numpy(matches, "_query")
            fresh = np.full_like(best[rows], np.inf)
            fresh[np.searchsorted(rows, query), _positions_within_groups(query)] = (
                column_to_numpy(matches, "nearness")
            )
            best[rows] = np.sort(np.hstack([best[rows], fresh]))[:, : self.count]
            bounds[rows] = np.minimum(bounds[rows], best[rows, -1])
            found.append(matches)
            added += len(matches)
            if added > 2 * best.size:
                found, added = [trimmed(found)], 0
        return trimmed(found).drop_columns("_query").to_batches() if found else []


EXACT = NeighbourSearch()
APPROXIMATE = NeighbourSearch(probes=16, exact=False, cell_rows=256)


@dataclass(frozen=True)
class _Cells:
    """The centres, and per ``cell``: its ``rows``, ``spaces``, ``first_block`` and ``blocks``."""

    centres: np.ndarray
    table: pa.Table
    prepare: PreprocessFn

    @property
    def rows(self) -> int:
        """The number of rows in all cells."""
        return int(column_to_numpy(self.table, "rows").sum())

    def of_space(self, space: int) -> pa.Table:
        """The cells that have rows in a space."""
        cell, spaces = _flatten_spaces(self.table)
        return self.table.take(cell[spaces == space])

    def of_blocks(self, blocks: np.ndarray) -> np.ndarray:
        """The cell that each block belongs to."""
        places = (
            np.searchsorted(column_to_numpy(self.table, "first_block"), blocks, "right")
            - 1
        )
        return column_to_numpy(self.table, "cell")[places]

    def view(self, known: Batch, space: int) -> Batch:
        """The rows of a space, block after block, with the vectors that they have in it."""
        row, spaces = _flatten_spaces(known)
        own = row[spaces == space]
        own = own[np.argsort(column_to_numpy(known, "block")[own], kind="stable")]
        vectors = matrix_to_list_array(
            self.prepare(space, list_column_to_matrix(known, "vector")[own])
        )
        return (
            known.drop_columns(["spaces", "vector"])
            .take(own)
            .append_column("vector", vectors)
        )

    def by_space(self, work: Callable) -> Callable[[pa.Table, pa.Table], pa.Table]:
        """``work(queries, known)`` for rows of any spaces, given that for rows of one."""

        def in_turn(queries: pa.Table, known: pa.Table) -> pa.Table:
            spaces = column_to_numpy(queries, "space")
            return pa.concat_tables(
                work(queries.filter(spaces == space), self.view(known, space))
                for space in np.unique(spaces)
            )

        return in_turn

    def route(
        self, probes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """List the blocks of each query's ``probes`` nearest cells."""
        for batch in filter(len, batches):
            vectors = list_column_to_matrix(batch, "vector")
            spaces = column_to_numpy(batch, "space")
            for space in np.intersect1d(
                spaces, flatten_list_column(self.table, "spaces")
            ):
                own = self.of_space(space)
                centres = self.centres[own["cell"]]
                for rows in _iter_chunks(np.flatnonzero(spaces == space), len(centres)):
                    to_centres = _squared_distances(vectors[rows], centres)
                    nearest = np.argpartition(to_centres, min(probes, len(centres)) - 1)
                    chosen = np.zeros(to_centres.shape, bool)
                    np.put_along_axis(chosen, nearest[:, :probes], True, axis=1)
                    yield batch.take(rows).append_column(
                        "block", _get_block_ids(chosen, own)
                    )

    def farthest(self, queries: pa.Table, probes: int) -> np.ndarray:
        """For queries of one space, the squared distance to the last of ``probes`` centres."""
        centres = self.centres[self.of_space(queries["space"][0].as_py())["cell"]]
        if probes >= len(centres):
            return np.full(len(queries), np.inf)
        parts = _iter_chunks(list_column_to_matrix(queries, "vector"), len(centres))
        ranked = (
            np.partition(_squared_distances(part, centres), probes - 1)
            for part in parts
        )
        return np.concatenate([distances[:, probes - 1].copy() for distances in ranked])

    def in_reach(
        self, queries: pa.Table, bounds: np.ndarray, pages: Iterator[pa.Table]
    ) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """Each block, with the queries that probe its cell and have its border and its ball within
        their bound. The queries share a space, and ``bounds`` may be lowered between blocks.
        """
        vectors = list_column_to_matrix(queries, "vector")
        homes = column_to_numpy(queries, "home")
        slack = _distance_tolerance(vectors, self.centres)
        to_home = _squared_norms(vectors - self.centres[homes])
        farthest = column_to_numpy(queries, "farthest") + slack
        for page in pages:
            known = self.view(page, queries["space"][0].as_py())
            numbers, sizes = np.unique(
                column_to_numpy(known, "block"), return_counts=True
            )
            centres = self.centres[self.of_blocks(numbers)]
            parts = _iter_chunks(centres, len(vectors))
            to_centres = chain.from_iterable(
                _squared_distances(part, vectors) for part in parts
            )
            for centre, to_centre, end, size in zip(
                centres, to_centres, sizes.cumsum(), sizes
            ):
                block = known.slice(end - size, size)
                rows = np.flatnonzero(to_centre <= farthest)
                radius = np.sqrt(
                    _squared_norms(
                        list_column_to_matrix(block, "vector") - centre
                    ).max()
                )
                away = to_centre[rows] - slack[rows]
                reach = np.sqrt(bounds[rows] + slack[rows])
                # The plane halfway between the two centres lies excess / (2 * apart) away.
                excess = away - to_home[rows]
                apart = np.sqrt(_squared_norms(self.centres - centre))
                near = (excess / reach <= 2 * apart[homes[rows]]) & (
                    away <= (reach + radius) ** 2
                )
                if near.any():
                    yield block, rows[near]

    def compare(
        self,
        sample: pa.Table,
        count: int,
        differing: str | None,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Each sampled query's best rows in every batch, and the ``probes`` that reach them."""
        asking = column_to_numpy(sample, "space")
        turns = {}
        for batch in filter(len, batches):
            for space in np.intersect1d(asking, flatten_list_column(batch, "spaces")):
                queries = np.flatnonzero(asking == space)
                known = self.view(batch, space)
                asked = sample.take(queries)
                own = column_to_numpy(self.of_space(space), "cell")
                if space not in turns:
                    to_centres = _squared_distances(
                        list_column_to_matrix(asked, "vector"), self.centres[own]
                    )
                    turns[space] = to_centres.argsort().argsort() + 1
                query, row, _, squared = _find_k_nearest(asked, known, count, differing)
                cell = np.searchsorted(
                    own, self.of_blocks(column_to_numpy(known, "block")[row])
                )
                columns = [
                    queries[query],
                    squared.round(_DECIMALS),
                    turns[space][query, cell],
                ]
                yield pa.record_batch(columns, ["query", "nearness", "probes"])


def _tiles(
    queries: DataFrame, keys: Sequence[str], sizes: Mapping[int, int], tile_rows: int
) -> DataFrame:
    """The queries, of which each space has ``sizes``, packed into tiles of one space each.

    Tiles have fewer than ``tile_rows`` where that keeps the cores busy. Unlike sharing out the
    known rows, this leaves each query with one list of matches.
    """
    tasks = _TILES_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
    rows = math.ceil(
        np.clip(sum(sizes.values()) / tasks, tile_rows / _PARTS_PER_TILE, tile_rows)
    )
    counts = [math.ceil(size / rows) for size in sizes.values()]

    def of_space(numbers: list[int]) -> Column:
        return map_from_arrays(lit(list(sizes)), lit(numbers))[col("space")]

    last = of_space(list(accumulate(counts))) - 1
    return pack_blocks(
        queries, last - pmod(xxhash64(*keys), of_space(counts)), sum(counts)
    )


def _flatten_spaces(rows: Batch) -> tuple[np.ndarray, np.ndarray]:
    """The row and the space of every entry in the column ``spaces``."""
    lengths = pc.list_value_length(rows["spaces"]).to_numpy()
    return np.repeat(np.arange(len(rows)), lengths), flatten_list_column(rows, "spaces")


def _get_block_ids(chosen: np.ndarray, cells: pa.Table) -> pa.ListArray:
    """For each row of ``chosen``, the numbers of all blocks of the cells that it marks."""
    counts = column_to_numpy(cells, "blocks")
    cell = np.nonzero(chosen)[1]
    visit = np.repeat(np.arange(len(cell)), counts[cell])
    blocks = column_to_numpy(cells, "first_block")[
        cell[visit]
    ] + _positions_within_groups(visit)
    offsets = np.append(0, np.cumsum(chosen @ counts))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), blocks.astype(np.int32))


def _place(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        cell = _find_nearest_centres(list_column_to_matrix(batch, "vector"), centres)
        yield batch.append_column("cell", pa.array(cell, pa.int32()))


def _assign_cells_by_space(
    centres: np.ndarray, prepare: PreprocessFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Each row once per cell that it falls in, with the ``spaces`` in which it does."""
    for batch in filter(len, batches):
        vectors, (row, spaces) = list_column_to_matrix(
            batch, "vector"
        ), _flatten_spaces(batch)
        pairs = row * len(centres)
        for space in np.unique(spaces):
            own = spaces == space
            pairs[own] += _find_nearest_centres(
                prepare(space, vectors[row[own]]), centres
            )
        distinct, counts = np.unique(pairs, return_counts=True)
        offsets = np.append(0, counts.cumsum()).astype(np.int32)
        listed = pa.ListArray.from_arrays(offsets, spaces[pairs.argsort(kind="stable")])
        yield (
            batch.drop_columns("spaces")
            .take(distinct // len(centres))
            .append_column("spaces", listed)
            .append_column("cell", pa.array(distinct % len(centres), pa.int32()))
        )


def _find_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    parts = _iter_chunks(vectors, len(centres))
    return np.concatenate(
        [_squared_distances(part, centres).argmin(axis=1) for part in parts]
    )


def _may_have_neighbour_within_bound(
    vectors: np.ndarray, bounds: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Per query, whether any target could lie within its bound.

    This is judged in single precision, with every distance shortened by more than its rounding.
    """
    middle = np.median(targets[:: max(len(targets) // 15, 1)], axis=0)
    vectors = vectors - middle
    targets = targets - middle
    shrink = 1 - 2 * (len(middle) + 4) * float(np.finfo(np.float32).eps)
    own = shrink * _squared_norms(vectors)
    theirs = shrink * _squared_norms(targets)
    if 4 * max(own.max(), theirs.max()) > float(np.finfo(np.float32).max):
        return np.ones(len(vectors), bool)
    extended = np.hstack([vectors, np.ones((len(vectors), 1))], dtype=np.float32)
    weights = np.hstack([-2 * targets, theirs[:, None]], dtype=np.float32)
    pieces = np.array_split(weights, math.ceil(len(weights) / _SCREENED_ROWS))
    lowest = [
        np.min([(piece @ part.T).min(axis=0) for piece in pieces], axis=0)
        for part in np.array_split(
            extended, math.ceil(len(extended) / _SCREENED_QUERIES)
        )
    ]
    return np.concatenate(lowest) + own <= bounds + _TIE


def _find_k_nearest(
    queries: pa.Table, known: pa.Table, count: int, differing: str | None
) -> list[np.ndarray]:
    """The query, known row, place from 0 and squared distance of each query's best rows.

    Matrix products shortlist the rows that could be among them; only those are measured exactly.
    """
    if not len(known):
        return [*np.zeros((3, 0), int), np.zeros(0)]
    vectors = list_column_to_matrix(queries, "vector")
    targets = list_column_to_matrix(known, "vector")
    slack = _distance_tolerance(vectors, targets)
    limits = column_to_numpy(queries, "bound") - _squared_norms(vectors)
    extended = np.column_stack([vectors, np.ones(len(vectors))])
    weights = np.vstack([-2 * targets.T, _squared_norms(targets)])
    owners = (
        [column_to_numpy(side, differing) for side in (queries, known)]
        if differing
        else None
    )
    last = min(count, len(targets)) - 1
    runs = np.arange(0, len(targets), max(len(targets) // (4 * count), 1))

    found = []
    for rows in _iter_chunks(np.arange(len(vectors)), len(targets)):
        rough = extended[rows] @ weights
        if owners:
            rough[owners[0][rows, None] == owners[1]] = np.inf
        # The best rows of a few runs bound the last neighbour nearly as tightly as a full sort.
        run_bests = np.sort(np.minimum.reduceat(rough, runs, axis=1), axis=1)
        limit = np.minimum(run_bests[:, last], limits[rows]) + slack[rows]
        listed = np.flatnonzero(rough < limit[:, None])
        query = rows[listed // len(targets)]
        target = listed % len(targets)
        squared = _squared_norms(vectors[query] - targets[target])
        order = np.lexsort((target, squared.round(_DECIMALS), query))
        place = _positions_within_groups(query[order])
        best = order[place < count]
        found.append((query[best], target[best], place[place < count], squared[best]))
    return [np.concatenate(parts) for parts in zip(*found)]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _squared_norms(left)[:, None] - 2 * left @ right.T + _squared_norms(right)


def _distance_tolerance(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """More than the rounding of a tie and the error of a matrix product can amount to."""
    return _TIE + 1e-13 * (_squared_norms(vectors) + _squared_norms(others).max())


def _positions_within_groups(ascending: np.ndarray) -> np.ndarray:
    """Each element's place, from 0, among its equals."""
    return np.arange(len(ascending)) - np.searchsorted(ascending, ascending)


def _iter_chunks(rows: np.ndarray, distances_each: int) -> Iterator[np.ndarray]:
    step = max(_CHUNK // distances_each, 16)
    return (rows[first : first + step] for first in range(0, len(rows), step))
