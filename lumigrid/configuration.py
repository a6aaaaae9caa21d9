"""Parse product settings from plain data such as JSON, so binning can change without new code."""

import json
import math
import re
from collections.abc import Collection, Mapping
from dataclasses import replace
from typing import Any

from lumigrid.functions.binning import Axis
from lumigrid.operators.rings import slice_columns
from lumigrid.settings import PRODUCTS, LightTableSettings, PsfSettings

Settings = LightTableSettings | PsfSettings


def get_default_settings(detector: str, signal: str) -> Settings:
    """Return the default settings for a detector's S1 table, S2 table or PSF."""
    if (detector, signal) not in PRODUCTS:
        available = ", ".join(" ".join(product) for product in PRODUCTS)
        raise ValueError(
            f"there is no product for {detector} {signal}; choose from: {available}"
        )
    return PRODUCTS[detector, signal]


def _validate_keys(mapping: Any, allowed_keys: Collection[str], label: str) -> None:
    if not isinstance(mapping, Mapping):
        raise ValueError(f"{label} must be given by name, not as {mapping!r}")
    if unknown_keys := sorted(mapping.keys() - allowed_keys):
        raise ValueError(
            f"unknown {label} {unknown_keys}; choose from: {', '.join(allowed_keys)}"
        )


def _parse_axis(name: str, spec: Any) -> Axis:
    match spec:
        case [
            int() | float() as low,
            int() | float() as high,
            int() | float() as width,
        ] if (
            math.isfinite(high - low + width) and low < high and width > 0
        ):
            return Axis.covering(low, high, width, include_low=name != "depth")
    raise ValueError(
        f"axis {name} needs a low end, a higher end and a positive width: {spec}"
    )


def parse_settings(described: Mapping[str, Any]) -> Settings:
    """Return the default settings for a ``detector`` and ``signal`` with overrides applied.

    ``product`` names the output and ``production`` selects the runs. ``axes`` gives
    ``[low, high, width]`` for any of ``x``, ``y`` and ``z``, or for a PSF's ``distance`` and
    ``depth``. ``config`` sets published parameters. Unknown keys and invalid values raise
    ``ValueError``.
    """
    name_keys = ["product", "production"]
    _validate_keys(
        described, ["detector", "signal", *name_keys, "axes", "config"], "settings"
    )
    settings = get_default_settings(described.get("detector"), described.get("signal"))
    settings = replace(
        settings, **{key: str(described[key]) for key in name_keys if key in described}
    )
    if not re.fullmatch(r"\w[\w.-]*", settings.product):
        raise ValueError(
            f"{settings.product!r} cannot be the name of a product's folder"
        )

    is_psf, axes = isinstance(settings, PsfSettings), described.get("axes", {})
    _validate_keys(axes, ["distance", "depth"] if is_psf else ["x", "y", "z"], "axes")
    axes = {name: _parse_axis(name, spec) for name, spec in axes.items()}
    config = {
        key: str(value) for key, value in dict(described.get("config", {})).items()
    }
    if not is_psf:
        return replace(
            settings.with_config(**config), grid=replace(settings.grid, **axes)
        )
    settings = replace(settings, **axes)
    slice_columns(settings.depth)
    pitch_config = {"pitch_z": str(float(settings.depth.width))}
    return replace(settings, config={**settings.config, **config, **pitch_config})


def read_settings(path: str) -> list[Settings]:
    """Read product settings from a JSON file containing one object or a list of objects."""
    with open(path, encoding="utf-8") as file:
        raw_config = json.load(file)
    return list(
        map(
            parse_settings, raw_config if isinstance(raw_config, list) else [raw_config]
        )
    )
