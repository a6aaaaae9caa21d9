"""Test jobs and operators that have no SQL reference against brute-force implementations."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lumigrid.functions.binning import Axis, Grid
from lumigrid.operators import clipping, id_ranges, matching, ordered, spatial
from lumigrid.operators.inspection import weighted_histogram2d
from lumigrid.plans import (
    coverage,
    coverage_sql,
    reconstruction,
    robust_tables,
    shared_sql,
)
from tests.comparing import assert_same_rows, make_df, run_sql
from tests.toy_data import ToyData

pytestmark = pytest.mark.usefixtures("many_partitions")
on_tiny_and_odd_data = pytest.mark.parametrize(
    "data_dir", ["tiny", "odd"], indirect=True
)


def s2_samples(data_dir):
    groups = defaultdict(list)
    for row in run_sql(
        f"WITH {shared_sql.LARGE_S2} FROM samples", data_dir
    ).to_pylist():
        groups[row["sensor_id"], row["x"], row["y"]].append(row["light"])
    return groups


def clip(values):
    retained, rounds = values, 0
    while len(retained) > 1:
        mean, std = statistics.mean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * std]
        if len(inliers) == len(retained):
            break
        retained, rounds = inliers, rounds + 1
    return len(values), len(retained), statistics.mean(retained), rounds


@pytest.mark.parametrize("gathered", [20_000, 25, 0])
def test_in_task_and_distributed_sigma_clipping_match_reference(
    spark, tmp_path, monkeypatch, gathered
):
    monkeypatch.setattr(clipping, "MAX_GATHERED_VALUES", gathered)
    rng, data = random.Random(5), ToyData()
    data.sensor(0)
    data.run(1, "large_s2", nphotons=1000)
    charges_by_x = {
        0.0: [
            *(rng.randrange(80, 120) for _ in range(150)),
            200,
            900,
            10**4,
            10**6,
            None,
            -40,
        ],
        50.0: [7] * 30,
        100.0: [3] * 10 + [4],
        150.0: [3] * 9 + [4],
        200.0: [5],
    }
    samples = [(x, charge) for x, charges in charges_by_x.items() for charge in charges]
    for event_id, (x, charge) in enumerate(samples):
        data.event(1, event_id, (x, 0.0, None), [(0, charge)])
    data.event(1, 0, (0.0, 0.0, 0.0))
    data_dir = data.write(tmp_path)

    expected = pd.DataFrame(
        [(*key, *clip(values)) for key, values in s2_samples(data_dir).items()],
        columns=["sensor_id", "x", "y", "n", "kept_n", "mean_light", "rounds"],
    ).astype({"rounds": "int32"})
    assert expected.rounds.max() >= 4
    assert_same_rows(robust_tables.clipped_light_table(spark, data_dir), expected)


@on_tiny_and_odd_data
def test_holes_are_filled_outwards_from_known_cells(spark, data_dir):
    centres = [float(centre) for centre in range(-490, 500, 20)]
    disc = {(x, y) for x in centres for y in centres if math.hypot(x, y) <= 500}
    known_cells = defaultdict(dict)
    for (sensor_id, x, y), values in s2_samples(data_dir).items():
        if (x, y) in disc:
            known_cells[sensor_id][x, y] = statistics.fmean(values)

    def neighbours(x, y):
        return [(x - 20, y), (x + 20, y), (x, y - 20), (x, y + 20)]

    rows = []
    for sensor_id, frontier in known_cells.items():
        light, fill_round = {}, 0
        while frontier:
            rows += [
                (sensor_id, *cell, value, fill_round)
                for cell, value in frontier.items()
            ]
            light, fill_round = light | frontier, fill_round + 1
            to_fill = {
                adj for cell in frontier for adj in neighbours(*cell)
            } & disc - light.keys()
            frontier = {
                cell: statistics.fmean(
                    light[adj] for adj in neighbours(*cell) if adj in light
                )
                for cell in to_fill
            }
    expected = pd.DataFrame(
        rows, columns=["sensor_id", "x", "y", "light", "fill_round"]
    )
    actual = robust_tables.fill_table_holes(spark, data_dir)
    assert_same_rows(actual, expected.astype({"fill_round": "int32"}))


def flood_fill(kinds):
    """Map each cell to the smallest cell in its region; ``kinds`` maps index tuples to kinds."""
    roots = {}
    for root in sorted(kinds):
        stack = [root]
        while stack:
            cell = stack.pop()
            if cell not in roots and kinds.get(cell) == kinds[root]:
                roots[cell] = root
                for axis, step in itertools.product(range(len(cell)), (-1, 1)):
                    stack.append((*cell[:axis], cell[axis] + step, *cell[axis + 1 :]))
    return roots


@pytest.mark.parametrize("data_dir", ["small", "odd"], indirect=True)
def test_coverage_regions_match_flood_fill(spark, data_dir):
    voxels = (
        run_sql(coverage_sql.POINTS_PER_VOXEL, data_dir).to_pandas().query("in_active")
    )
    bins = np.rint(
        (voxels[["x", "y", "z"]] - (-490, -490, 5)) / (65.33, 65.33, 20)
    ).astype(int)
    cells = list(bins.itertuples(index=False, name=None))
    roots = flood_fill(dict(zip(cells, voxels.point_count > 0, strict=True)))
    ids = [np.ravel_multi_index(roots[cell], (17, 17, 60)) for cell in cells]
    sizes = Counter(ids)
    expected = voxels[["x", "y", "z"]].assign(
        covered=voxels.point_count > 0,
        region_id=ids,
        region_size=[sizes[i] for i in ids],
    )
    assert_same_rows(coverage.coverage_regions(spark, data_dir), expected)


@pytest.mark.parametrize("shape", [(25, 25), (9, 7, 8)])
def test_connected_regions_match_flood_fill_on_random_grids(spark, shape):
    rng = random.Random(2)
    grid = Grid(*(Axis(0, 1, bins) for bins in shape))
    kinds = {
        cell: rng.random() < 0.4 for cell in np.ndindex(shape) if rng.random() < 0.95
    }
    cell_ids = {cell: int(np.ravel_multi_index(cell, shape)) for cell in kinds}
    cells = make_df(spark, cell=list(cell_ids.values()), kind=list(kinds.values()))
    actual = spatial.label_connected_regions(cells, grid, "kind").collect()
    expected = {
        cell_ids[cell]: cell_ids[root] for cell, root in flood_fill(kinds).items()
    }
    assert {row.cell: row.region_id for row in actual} == expected


def richardson_lucy(charges, positions, profile):
    peak_pos = positions[min(charges, key=lambda sensor: (-charges[sensor], sensor))]
    nearby = [
        sensor for sensor, pos in positions.items() if math.dist(pos, peak_pos) <= 40
    ]
    pixels = np.add(peak_pos, list(itertools.product(range(-10, 11, 2), repeat=2)))
    bins = [
        [math.ceil(math.dist(positions[s], pixel)) - 1 for pixel in pixels]
        for s in nearby
    ]
    kernel = np.array(
        [[profile.get(max(dist_bin, 0), 0.0) for dist_bin in row] for row in bins]
    )
    weights = np.ones(len(pixels))
    for _ in range(20):
        expected = kernel @ weights
        ratios = [
            charges.get(s, 0) / e if e else 0
            for s, e in zip(nearby, expected, strict=True)
        ]
        weights *= (ratios @ kernel) / np.where(
            kernel.any(axis=0), kernel.sum(axis=0), np.inf
        )
    return weights @ pixels / weights.sum() if weights.any() else (None, None)


@on_tiny_and_odd_data
def test_deconvolution_matches_per_event_reference(spark, data_dir):
    ctes = shared_sql.production("large_psf", "large")
    sipms = run_sql(f"WITH {ctes} FROM sipms", data_dir).to_pylist()
    positions = {row["sensor_id"]: (row["sensor_x"], row["sensor_y"]) for row in sipms}
    psf = run_sql(
        "FROM old_psf WHERE isfinite(z_m5) AND z_m5 > 0", data_dir
    ).to_pylist()
    profile = {row["dist_xy"]: row["z_m5"] for row in psf}
    events = defaultdict(dict)
    for row in run_sql(
        f"WITH {ctes} FROM charges WHERE charge > 0", data_dir
    ).to_pylist():
        if row["sensor_id"] in positions:
            events[row["file_id"], row["event_id"]][row["sensor_id"]] = row["charge"]

    rows = [
        (*event, *richardson_lucy(q, positions, profile)) for event, q in events.items()
    ]
    expected = pd.DataFrame(rows, columns=["file_id", "event_id", "x", "y"])
    assert_same_rows(reconstruction.psf_deconvolution(spark, data_dir), expected)


def test_deconvolution_returns_nulls_without_psf_or_sensor_position(spark, tmp_path):
    data = ToyData()
    data.sensor(1000, "SIPM")
    data.run(1, "large_psf", nphotons=None)
    data.event(1, 1, None, [(1000, 5)])
    data.sensor(1001, "SIPM", (math.nan, 0.0))
    data.event(1, 2, None, [(1001, 5)])
    actual = reconstruction.psf_deconvolution(spark, data.write(tmp_path)).collect()
    assert sorted(actual) == [(1, 1, None, None), (1, 2, None, None)]


@pytest.mark.parametrize("rows_per_part", [100, 2])
def test_best_match_breaks_ties_by_smallest_x_then_y(spark, monkeypatch, rows_per_part):
    monkeypatch.setattr(matching, "MAX_ROWS_PER_PART", rows_per_part)
    patterns = make_df(
        spark,
        x=[5.0, 1.0, 1.0, 0.0, 9.0],
        y=[0.0, 7.0, 3.0, 0.0, 9.0],
        pattern=[[3.0, 1.0], [6.0, 2.0], [3.0, 1.0], [1.0, 1.0], [1.0, 9.0]],
    )
    events = make_df(
        spark, file_id=[1] * 3, event_id=[1, 2, 3], charges=[[30, 10], [0, 4], [5, 5]]
    )
    actual = matching.best_match(events, patterns).select(
        "event_id", "match.x", "match.y"
    )
    assert sorted(actual.collect()) == [(1, 1, 3), (2, 9, 9), (3, 0, 0)]


def test_overlapping_ranges_match_pairwise_comparison(spark):
    rng = random.Random(7)
    min_id = -(2**63)
    max_id = 2**63 - 1
    starts = [rng.randrange(-300, 300) for _ in range(80)]
    spans = [(start, start + rng.choice((0, 1, 7, 64, 200))) for start in starts]
    spans += [
        (min_id, max_id),
        (min_id, min_id),
        (max_id, max_id),
        (0, 63),
        (0, 63),
        (64, 127),
    ]
    rows = [
        (owner, owner % 2, *span) for owner, span in enumerate(spans * 2 + spans[:1])
    ]
    ranges = spark.createDataFrame(
        rows, "owner long, kind long, first_id long, last_id long"
    )

    pairs = id_ranges.find_overlapping_ranges(ranges, "kind").collect()
    expected = [
        (a[0], b[0])
        for a, b in itertools.combinations(rows, 2)
        if a[1] == b[1] and a[2] <= b[3] and b[2] <= a[3]
    ]
    assert sorted(tuple(sorted((a.owner, b.owner))) for a, b in pairs) == expected


def test_running_totals_and_neighbours_span_range_partitions(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"key": ["hot"] * 290 + ["lone"] + ["few"] * 9, "at": rng.permutation(300)}
    )
    pdf = pdf.assign(amount=rng.integers(-5, 9, 300)).sort_values(["key", "at"])
    groups = pdf.groupby("key")
    df = spark.createDataFrame(pdf).repartition(4)

    expected_totals = pdf.assign(
        group_total=groups.amount.transform("sum"), running_total=groups.amount.cumsum()
    )
    assert_same_rows(
        ordered.running_total(df, ["key"], ["at"], F.col("amount")), expected_totals
    )
    expected_neighbours = pdf.assign(
        place=groups.cumcount(),
        previous=groups["at"].shift(1),
        next=groups["at"].shift(-1),
    ).astype({"previous": "Int64", "next": "Int64"})
    assert_same_rows(ordered.with_neighbours(df, ["key"], "at"), expected_neighbours)


def test_weighted_histogram_matches_numpy(spark):
    rng = np.random.default_rng(4)
    grid = Grid(Axis(0, 2, 3), Axis(-2, 1, 4))
    x = rng.integers(-1, 8, 200).astype(float)
    y = rng.integers(-6, 7, 200) / 2
    weight = rng.random(200)
    df = make_df(spark, x=x, y=y, weight=weight)
    actual = weighted_histogram2d(df, [], grid, ["weight"]).orderBy("cell").toArrow()
    expected, _, _ = np.histogram2d(x, y, [grid.x.edges, grid.y.edges], weights=weight)
    np.testing.assert_allclose(actual["weight"], expected.ravel())
