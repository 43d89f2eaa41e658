"""An image recogniser that keeps one template per label: the mean of that label's normalised images.

Labels are people, so their number grows with the data. The model is therefore a table, and it decides on two levels.
There is a cell, given by a random direction, for every few labels. Faces and templates go to the cells that they point
to most and are joined there, and the softmax runs over all templates met. The work per face does not grow.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.tensors import to_list_array, to_tensor
from tallyworks.operators.cleaning import union_all
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import with_position
from tallyworks.sources.workspace import materialize

# Correlations lie between -1 and 1; this factor turns them into the logits of the softmax.
SOFTMAX_SCALE = 40.0

# The softmax also has an outcome for strangers, which counts as a template with this correlation.
UNKNOWN_CLASS_SIMILARITY = 0.5

LABELS_PER_CELL = 256
CELLS_PER_IMAGE = 24
SEED = 42

_SCORED_AT_ONCE = 1_000

# A fuller cell is cut into tiles of about this many templates and faces.
_TILE_ROWS = 2_000


def normalise_pixels(images: pa.Array, pixels: int) -> np.ndarray:
    """Grey images of one size as rows of mean 0 and length 1, which removes brightness and contrast."""
    grey = (
        np.frombuffer(b"".join(images.to_pylist()), dtype=np.uint8)
        .reshape(-1, pixels)
        .astype(np.float64)
    )
    return _l2_normalise_rows(grey - grey.mean(axis=1, keepdims=True))


def fit_templates(samples: DataFrame, pixels: int) -> DataFrame:
    """From ``label`` and ``image``: each ``label`` with its ``template`` and its ``class_index`` in sorted order."""
    images = samples.select("label", _normalised_image(pixels).alias("values"))
    templates = with_position(
        images.groupBy("label").agg(
            _elementwise_mean("values", pixels).alias("template")
        ),
        ["label"],
    )
    return templates.select(
        (F.col("position") - 1).alias("class_index"), "label", "template"
    )


def classify_images(
    images: DataFrame,
    templates: DataFrame,
    pixels: int,
    cell_labels: int = LABELS_PER_CELL,
) -> DataFrame:
    """Add the ``predicted`` label of each ``image``, the first in sorted order on ties, and its ``probability``.

    An image that shares no cell with any template gets the first label, with the probability of a blind guess.
    """
    labels, first_label, centre = templates.agg(
        F.count("*"), F.min("label"), _elementwise_mean("template", pixels)
    ).first()
    side = (
        math.ceil(math.sqrt(labels * CELLS_PER_IMAGE / cell_labels))
        if labels > cell_labels
        else 1
    )
    cells_of = _build_cell_assigner(np.array(centre), side)
    faces = (
        images.select("image")
        .distinct()
        .withColumn("cells", cells_of(_normalised_image(pixels)))
    )
    known = templates.select("label", "template", cells_of("template").alias("cells"))
    tiles = _assign_tiles(materialize(faces), materialize(known))

    def closest(tile: pa.Table) -> pa.Table:
        """Of the templates that a face first meets here: the best ``label``, its ``weight``, and the sum of all."""
        own_faces, own_templates = tile.filter(tile["image"].is_valid()), tile.filter(
            tile["label"].is_valid()
        )
        own_templates = own_templates.sort_by("label")
        stored = _l2_normalise_rows(
            to_tensor(own_templates["template"].combine_chunks(), pixels)
        )
        similarities = (normalise_pixels(own_faces["image"], pixels) @ stored.T).round(
            9
        )
        cells = (
            to_tensor(own["cells"].combine_chunks(), len(tile["cells"][0]))
            for own in (own_faces, own_templates)
        )
        weights = np.exp(SOFTMAX_SCALE * similarities) * _is_first_shared_cell(
            tile["cell"][0].as_py(), *cells
        )
        best = np.argsort(-weights, axis=1, kind="stable")[:, :1]
        rows = np.repeat(np.arange(len(own_faces)), best.shape[1])
        columns = best.ravel()
        image = own_faces["image"].take(rows)
        label = own_templates["label"].take(columns)
        weight = weights[rows, columns]
        mass = weights.sum(axis=1)[rows]
        return pa.table(
            {"image": image, "label": label, "weight": weight, "mass": mass}
        )

    grouped = tiles.groupBy("cell", "face_tile", "template_tile")
    candidates = grouped.applyInArrow(
        closest, "image binary, label string, weight double, mass double"
    )
    named = candidates.groupBy("image").agg(
        F.min_by("label", F.struct(-F.col("weight"), "label")).alias("predicted"),
        (
            F.max("weight")
            / (F.sum("mass") + math.exp(SOFTMAX_SCALE * UNKNOWN_CLASS_SIMILARITY))
        ).alias("probability"),
    )
    return lookup_join(images, named, ["image"]).fillna(
        {"predicted": first_label, "probability": 1 / labels}
    )


def _build_cell_assigner(
    centre: np.ndarray, side: int
) -> Callable[[Column | str], Column]:
    """Finds the best of ``side`` times ``side`` cells for an image, seen from the ``centre`` of all templates.

    A cell's direction is the sum of one from each of two short lists, so its best cells are among the pairs of the
    best directions of each list.
    """
    lists = [
        _l2_normalise_rows(rows)
        for rows in np.random.default_rng(SEED).normal(size=(2, side, len(centre)))
    ]

    def best_of(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = np.argpartition(
            -scores, min(CELLS_PER_IMAGE, scores.shape[1]) - 1, axis=1
        )[:, :CELLS_PER_IMAGE]
        return places, np.take_along_axis(scores, places, axis=1)

    def best_cells(centred: np.ndarray) -> np.ndarray:
        (rows, row_scores), (columns, column_scores) = (
            best_of(centred @ directions.T) for directions in lists
        )
        pairs, _ = best_of(
            (row_scores[:, :, None] + column_scores[:, None]).reshape(len(centred), -1)
        )
        return np.take_along_axis(
            (side * rows[:, :, None] + columns[:, None]).reshape(len(centred), -1),
            pairs,
            axis=1,
        )

    @F.arrow_udf("array<bigint>")
    def cells_of(values: pa.Array) -> pa.Array:
        centred = to_tensor(values, len(centre)) - centre
        parts = np.array_split(centred, math.ceil(len(centred) / _SCORED_AT_ONCE))
        return to_list_array(np.concatenate([best_cells(part) for part in parts]))

    return cells_of


def _assign_tiles(faces: DataFrame, templates: DataFrame) -> DataFrame:
    """Both sides by ``cell`` and tile, such that each face meets each template of its cell in exactly one tile."""

    def by_cell(rows: DataFrame) -> DataFrame:
        return rows.withColumn("cell", F.explode("cells"))

    def tile_counts(rows: DataFrame, name: str) -> DataFrame:
        return (
            by_cell(rows)
            .groupBy("cell")
            .agg(F.ceil(F.count("*") / _TILE_ROWS).alias(f"{name}s"))
        )

    counts = tile_counts(faces, "face_tile").join(
        tile_counts(templates, "template_tile"), "cell"
    )

    def dealt(rows: DataFrame, identity: str, own: str, other: str) -> DataFrame:
        own_tile = F.pmod(F.xxhash64(identity), F.col(f"{own}s"))
        placed = lookup_join(by_cell(rows), counts, ["cell"], "inner").withColumn(
            own, own_tile
        )
        return placed.withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))
        )

    asked = dealt(faces, "image", "face_tile", "template_tile")
    return union_all([asked, dealt(templates, "label", "template_tile", "face_tile")])


def _is_first_shared_cell(
    cell: int, face_cells: np.ndarray, template_cells: np.ndarray
) -> np.ndarray:
    """For each face and template of ``cell``, whether they share no lower one. So each pair counts exactly once."""
    cells, places = np.unique(
        np.concatenate([face_cells, template_cells]), return_inverse=True
    )
    of_faces, of_templates = np.split(places, [len(face_cells)])
    in_lower = np.zeros((len(cells), len(template_cells)), bool)
    in_lower[of_templates, np.arange(len(template_cells))[:, None]] = (
        template_cells < cell
    )
    met = np.bitwise_or.reduce(np.packbits(in_lower, axis=1)[of_faces], axis=1)
    return np.unpackbits(met, axis=1, count=len(template_cells)) == 0


def _normalised_image(pixels: int) -> Column:
    @F.arrow_udf("array<double>")
    def normalised(images: pa.Array) -> pa.Array:
        return to_list_array(normalise_pixels(images, pixels))

    return normalised("image")


def _elementwise_mean(arrays: str, pixels: int) -> Column:
    return F.array(*(F.expr(f"avg({arrays}[{index}])") for index in range(pixels)))


def _l2_normalise_rows(rows: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(lengths > 0, lengths, 1)
