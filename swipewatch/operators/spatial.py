"""Exact 2D neighbour searches, implemented as equi-joins.

Points are indexed in a grid whose cell width equals the search radius, and each probe (query point) is joined
to the cells its radius overlaps. In a dense cell, an all-pairs comparison would take quadratic time in a
single task. Such cells are recursively subdivided into bounding boxes, and a probe descends only into the
boxes that it can neither prune nor accept in full.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from swipewatch.functions.numbers import all_finite, distance, length
from swipewatch.operators import union_all
from swipewatch.operators.ordering import top_n_per_key, with_zero_based_index
from swipewatch.operators.skew import salted_lookup_join, repartition_small_input
from swipewatch.sources.storage import materialize

BOX_POINTS_SETTING = "spark.swipewatch.boxPoints"
DEFAULT_BOX_POINTS = 128

# Number of child boxes along each axis when a box is subdivided.
_SPLITS_PER_AXIS = 4
# Sampling treats a box with more points than this as a single entry. Fixed so that no setting can change a sample.
_SAMPLING_BOX_POINTS = 256
# Cell indices are clamped to this magnitude so that they fit in 64 bits.
_MAX_CELL_INDEX = 2.0**62
_BOUNDS = ("_x_low", "_x_high", "_y_low", "_y_high")

Totals = Mapping[str, Callable[[str], Column]]


@dataclass(frozen=True)
class Points:
    """Rows with an id and an ``(x, y)`` position. The two sides of a search must not share any column names."""

    rows: DataFrame
    id: str
    position: tuple[str, str]

    def located(self) -> DataFrame:
        """Return the rows whose coordinates are both finite. Other rows never match, on either side of a search."""
        return self.rows.filter(all_finite(self.position))


def grid_cell(coordinate: Column, cell_width: float) -> Column:
    """Return the grid cell index along one axis."""
    return floor(
        greatest(
            least(coordinate / cell_width, lit(_MAX_CELL_INDEX)), lit(-_MAX_CELL_INDEX)
        )
    )


def join_within_radius(probes: Points, points: Points, radius: float) -> DataFrame:
    """Return all probe-point pairs strictly less than ``radius`` apart, with both sides' columns and ``distance``."""
    return _RadiusSearch(probes, points, radius).run()


def aggregate_within_radius(
    probes: Points,
    points: Points,
    radius: float,
    aggregations: Totals,
    by: Sequence[str] = (),
) -> DataFrame:
    """Like ``join_within_radius``, but partially aggregated, for callers that then group by probe and ``by``.

    One row may represent many points with the same ``by`` values. ``aggregations`` maps each column to the
    function that aggregates it, such as ``sum`` or ``min``.
    """
    return (
        _AggregateSearch(probes, points, radius, aggregations, by)
        .run()
        .select(*probes.rows.columns, *by, *aggregations)
    )


def find_nearest_neighbours(
    probes: Points, points: Points, k: int, initial_radius: float
) -> DataFrame:
    """Return each probe's ``k`` nearest points at any distance, with ``near_rank`` ordered by distance, then id.

    ``initial_radius`` only affects performance. Probes with too few points within it are retried with a larger
    radius, and the few that remain fall back to an unbounded search.
    """
    eligible_points = top_n_per_key(
        points.located(), points.position, [points.id], k, "_rank"
    ).drop("_rank")
    points = replace(points, rows=materialize(eligible_points))
    results = []
    for radius in (initial_radius, 8 * initial_radius, math.inf):
        candidates = _NearestSearch(probes, points, radius, k).run()
        ranked = top_n_per_key(
            candidates, [probes.id], ["distance", points.id], k, "near_rank"
        )
        if math.isinf(radius):
            results.append(ranked)
            break
        is_complete = F.count("*").over(Window.partitionBy(probes.id)) == k
        results.append(
            materialize(
                ranked.withColumn("_complete", is_complete)
                .filter("_complete")
                .drop("_complete")
            )
        )
        completed_ids = results[-1].filter("near_rank = 1").select(probes.id)
        probes = replace(
            probes, rows=probes.located().join(completed_ids, probes.id, "left_anti")
        )
        if probes.rows.isEmpty():
            break
    return union_all(results)


class Neighbourhoods:
    """The points within the radius of each probe, indexed for uniform sampling.

    ``choices`` has one row per probe with at least one neighbour. It lists individual points, and dense boxes with
    their sizes. A sample that falls in a box is resolved by its index among the box's points, which are indexed once.
    """

    def __init__(self, probes: Points, points: Points, radius: float):
        self._search = _SamplingSearch(probes, points, radius)
        matches = self._search.run()
        if not self._search.crowded_members:
            matches = matches.withColumns(
                dict.fromkeys(("_box", "_size"), lit(None).cast("bigint"))
            )
        neighbour_lists = matches.groupBy(probes.id).agg(
            sort_array(collect_list(points.id)).alias("_singles"),
            sort_array(
                collect_list(when(isnotnull("_box"), struct("_box", "_size")))
            ).alias("_boxes"),
            F.sum(coalesce("_size", lit(1))).alias("_reached"),
        )
        self.choices = materialize(neighbour_lists)

    def draw(self, df: DataFrame, random_int: Column, row_id: str) -> DataFrame:
        """Add the id of a neighbour, selected by ``random_int``, to each row. Rows whose probe has none are dropped."""

        def locate_box(acc: Column, box: Column) -> Column:
            is_inside = acc["_place"] < box["_size"]
            offset = when(is_inside, acc["_place"]).otherwise(
                acc["_place"] - box["_size"]
            )
            next_acc = struct(
                when(is_inside, box["_box"]).alias("_box"), offset.alias("_place")
            )
            return when(acc["_box"].isNull(), next_acc).otherwise(acc)

        sample_index = pmod(random_int, "_reached")
        box_offset = sample_index - size("_singles")
        initial_acc = struct(
            lit(None).cast("bigint").alias("_box"), box_offset.alias("_place")
        )
        point_id = self._search.points.id
        sampled = salted_lookup_join(
            df, self.choices, self._search.probes.id, row_id, "inner"
        ).select(
            *df.columns,
            when(box_offset < 0, get("_singles", sample_index.cast("int"))).alias(
                point_id
            ),
            when(box_offset >= 0, aggregate("_boxes", initial_acc, locate_box)).alias(
                "_in_box"
            ),
        )
        if not self._search.crowded_members:
            return sampled.drop("_in_box")
        members = with_zero_based_index(
            union_all(self._search.crowded_members), ["_box"], ["_member"], "_place"
        )
        members = members.select(struct("_box", "_place").alias("_in_box"), "_member")
        resolved = salted_lookup_join(materialize(sampled), members, "_in_box", row_id)
        return resolved.select(
            *df.columns, coalesce(point_id, "_member").alias(point_id)
        )


@dataclass(frozen=True)
class _RadiusSearch:
    """Finds all probe-point pairs within the radius.

    ``probe_boxes`` pairs each probe with a ``_box`` to search, and ``members`` pairs each point with the
    ``_box`` that contains it.
    """

    probes: Points
    points: Points
    radius: float

    def run(self) -> DataFrame:
        if not self.radius > 0:
            raise ValueError(f"the radius must be positive, not {self.radius}")
        max_cell_points, max_box_points = self._limits()
        probe_boxes, members = self._file_in_grid()
        if self._boxes(members).filter(col("_size") > max_cell_points).isEmpty():
            return self._compare(probe_boxes, members)

        is_dense = col("_size") > max_box_points
        results = []
        while True:
            boxes = materialize(self._boxes(members))
            probe_boxes = salted_lookup_join(
                probe_boxes, boxes, "_box", self.probes.id, "inner"
            )
            probe_boxes, whole_box_results = self._decide(
                probe_boxes.filter(self._in_reach(self._to_nearest_edge()))
            )
            members = salted_lookup_join(
                members,
                boxes.select("_box", "_size", *_BOUNDS),
                "_box",
                self.points.id,
                "inner",
            )
            members = materialize(
                members.withColumn("_part", self._part_of_box()).drop(*_BOUNDS)
            )
            self._note_crowded(members.filter(is_dense))
            results += [
                *whole_box_results,
                self._compare(
                    repartition_small_input(probe_boxes.filter(~is_dense)),
                    members.filter(~is_dense),
                ),
            ]
            if probe_boxes.filter(is_dense).isEmpty():
                return union_all(results)
            child_indices = explode(lit(list(range(_SPLITS_PER_AXIS**2))))
            probe_boxes = _descend_to_child_box(
                repartition_small_input(probe_boxes.filter(is_dense)).withColumn(
                    "_part", child_indices
                )
            )
            members = _descend_to_child_box(members.filter(is_dense))

    def _limits(self) -> tuple[int, int]:
        """Return the point count some cell must exceed for subdivision to pay off, and the maximum leaf box size."""
        max_box_points = int(
            self.points.rows.sparkSession.conf.get(
                BOX_POINTS_SETTING, str(DEFAULT_BOX_POINTS)
            )
        )
        return max_box_points * _SPLITS_PER_AXIS**2, max_box_points

    def _note_crowded(self, members: DataFrame) -> None:
        """Hook called at each level with the members of the dense boxes."""

    def _summaries(self) -> list[Column]:
        """Return the per-box aggregates that ``_decide`` needs in addition to size and bounds."""
        return []

    def _decide(self, probe_boxes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
        """Split the in-range probe-box pairs into those still to be searched and final results for the rest."""
        return (
            materialize(probe_boxes.select(*self.probes.rows.columns, "_box", "_size")),
            [],
        )

    def _file_in_grid(self) -> tuple[DataFrame, DataFrame]:
        """Assign probes and points to grid cells. With an infinite radius, the whole plane is one cell."""
        probe_cells = repartition_small_input(self.probes.located())
        margin = 0.0 if math.isinf(self.radius) else self.radius
        for axis, name in zip(("_column", "_row"), self.probes.position, strict=True):
            first_cell, last_cell = (
                grid_cell(col(name) + offset, self.radius)
                for offset in (-margin, margin)
            )
            probe_cells = probe_cells.withColumn(
                axis, explode(sequence(first_cell, last_cell))
            )
        point_cell = (
            grid_cell(col(name), self.radius) for name in self.points.position
        )
        return (
            probe_cells.select(
                *self.probes.rows.columns, xxhash64("_column", "_row").alias("_box")
            ),
            self.points.located().withColumn("_box", xxhash64(*point_cell)),
        )

    def _boxes(self, members: DataFrame) -> DataFrame:
        min_max_exprs = (
            agg_fn(name) for name in self.points.position for agg_fn in (F.min, F.max)
        )
        bounds = (
            expr.alias(name) for expr, name in zip(min_max_exprs, _BOUNDS, strict=True)
        )
        return members.groupBy("_box").agg(
            F.count("*").alias("_size"), *bounds, *self._summaries()
        )

    def _compare(self, probe_boxes: DataFrame, members: DataFrame) -> DataFrame:
        pairs = salted_lookup_join(
            probe_boxes.drop("_size"),
            members.drop("_size", "_part"),
            "_box",
            self.probes.id,
            "inner",
        )
        pairs = pairs.drop("_box").withColumn(
            "distance", distance(self.probes.position, self.points.position)
        )
        return pairs.filter(self._in_reach(col("distance")))

    def _in_reach(self, dist: Column) -> Column:
        return lit(True) if math.isinf(self.radius) else dist < self.radius

    def _to_nearest_edge(self) -> Column:
        return length(
            *(
                greatest(low - coord, coord - high, lit(0.0))
                for coord, low, high in _axes(self.probes)
            )
        )

    def _to_farthest_corner(self) -> Column:
        return length(
            *(
                greatest(coord - low, high - coord)
                for coord, low, high in _axes(self.probes)
            )
        )

    def _part_of_box(self) -> Column:
        """Return each point's child box index. If all points in a box coincide, they are hash-distributed by id."""
        # Halve before subtracting to avoid overflow. A point on the upper bound belongs to the last child box.
        fractions = (
            try_divide(coord / 2 - low / 2, high / 2 - low / 2)
            for coord, low, high in _axes(self.points)
        )
        x_index, y_index = (
            floor(fraction * math.nextafter(_SPLITS_PER_AXIS, 0))
            for fraction in fractions
        )
        hash_index = pmod(xxhash64("_box", self.points.id), lit(_SPLITS_PER_AXIS**2))
        return coalesce(
            x_index * _SPLITS_PER_AXIS + y_index, x_index, y_index, hash_index
        ).cast("int")


@dataclass(frozen=True)
class _NearestSearch(_RadiusSearch):
    """Prunes a box if another box with at least ``count`` points is entirely closer to the probe."""

    count: int

    def _decide(self, probe_boxes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
        upper_bound = when(
            col("_size") >= self.count, self._to_farthest_corner()
        ).otherwise(math.inf)
        bounded = probe_boxes.withColumn(
            "_bound", F.min(upper_bound).over(Window.partitionBy(self.probes.id))
        )
        return super()._decide(bounded.filter(self._to_nearest_edge() <= col("_bound")))


@dataclass(frozen=True)
class _AggregateSearch(_RadiusSearch):
    """Uses a box's aggregates instead of its points when the box lies entirely within the radius."""

    totals: Totals
    by: Sequence[str]

    def _added_up(self) -> list[Column]:
        return [agg_fn(name).alias(name) for name, agg_fn in self.totals.items()]

    def _summaries(self) -> list[Column]:
        min_key, max_key = (agg_fn(struct(*self.by)) for agg_fn in (F.min, F.max))
        is_single_group = (min_key == max_key) if self.by else lit(True)
        return [
            *self._added_up(),
            *(min_key[name].alias(name) for name in self.by),
            is_single_group.alias("_agree"),
        ]

    def _decide(self, probe_boxes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
        use_whole_box = col("_agree") & self._in_reach(self._to_farthest_corner())
        grouped = probe_boxes.groupBy(
            *self.probes.rows.columns,
            *self.by,
            when(~use_whole_box, col("_box")).alias("_box"),
        )
        aggregated = materialize(
            grouped.agg(F.sum("_size").alias("_size"), *self._added_up())
        )
        return aggregated.filter(isnotnull("_box")).drop(*self.by, *self.totals), [
            aggregated.filter(isnull("_box"))
        ]


@dataclass(frozen=True)
class _SamplingSearch(_RadiusSearch):
    """Returns a dense box's ``_box`` and ``_size`` instead of its points when it lies entirely within the radius."""

    crowded_members: list[DataFrame] = field(default_factory=list)

    def _limits(self) -> tuple[int, int]:
        return _SAMPLING_BOX_POINTS, _SAMPLING_BOX_POINTS

    def _note_crowded(self, members: DataFrame) -> None:
        self.crowded_members.append(
            members.select("_box", col(self.points.id).alias("_member"))
        )

    def _decide(self, probe_boxes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
        use_whole_box = (col("_size") > _SAMPLING_BOX_POINTS) & self._in_reach(
            self._to_farthest_corner()
        )
        flagged = materialize(
            probe_boxes.select(
                *self.probes.rows.columns,
                "_box",
                "_size",
                use_whole_box.alias("_whole"),
            )
        )
        return flagged.filter("not _whole").drop("_whole"), [flagged.filter("_whole")]


def _axes(points: Points) -> list[tuple[Column, ...]]:
    """Return the coordinate column and the box's lower and upper bound columns for each axis."""
    return [
        tuple(map(col, names))
        for names in zip(points.position, _BOUNDS[::2], _BOUNDS[1::2], strict=True)
    ]


def _descend_to_child_box(df: DataFrame) -> DataFrame:
    return df.withColumn("_box", xxhash64("_box", "_part")).drop("_size", "_part")
