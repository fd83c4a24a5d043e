"""Cleaning pipelines: a JSON list of steps folded over a DataFrame.

A specification is ``{"name": ..., "steps": [{"id", "type", "name", "config"}]}``.
Steps choose columns by type, never by name, and each step fits its
statistics on the previous step's output.  The row-order key (``order_by``)
is excluded from every step.  Unknown step types are errors, never skipped.

Fits re-run the plan before them, so the running table is written to the shared
checkpoint folder before a step that fits, if rows were moved or text was cleaned since
the last writing, and read from there.  Other steps are expressions over fitted values,
which cost less to repeat than to write.  Nothing stays in memory.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanfold.functions.columns import columns_of, nan_to_null
from cleanfold.functions.stats import null_counts
from cleanfold.operators import features, missing, outliers
from cleanfold.operators.columns import standardize_column_names
from cleanfold.operators.rows import remove_duplicates
from cleanfold.operators.text import clean_text
from cleanfold.session import stored

STEP_TYPES = ("load_file", "remove_duplicates", "standardize_column_names", "clean_text_data",
              "handle_missing", "handle_outliers", "transform_skewed_data", "feature_scaling",
              "categorical_encoding")

# The default cleaning sequence.
AUTO_CLEAN_SPEC = {
    "name": "auto_clean",
    "steps": [
        {"id": 1, "type": "standardize_column_names", "name": "Names", "config": {"method": "snake_case"}},
        {"id": 2, "type": "remove_duplicates", "name": "Duplicates", "config": {"subset": None}},
        {"id": 3, "type": "clean_text_data", "name": "Text", "config": {"trim_whitespace": True}},
        {"id": 4, "type": "handle_missing", "name": "Missing", "config": {
            "drop_threshold": 70, "numeric_method": "median", "categorical_method": "mode",
            "datetime_method": "interpolate"}},
        {"id": 5, "type": "handle_outliers", "name": "Outliers", "config": {"method": "iqr", "threshold": 1.5}},
    ],
}


_FITTED_FILLS = ("mean", "median", "mode")


def handle_missing(df: DataFrame, config: dict, order_by: str | None) -> DataFrame:
    exclude = [order_by] if order_by else []
    cfg = {"drop_threshold": 101, "numeric_method": "median", "categorical_method": "mode",
           "datetime_method": "median", **(config or {})}
    df = missing.drop_sparse_columns(df, float(cfg["drop_threshold"]), exclude=exclude)
    groups = {
        "numeric": (columns_of(df, "numeric", exclude), cfg["numeric_method"], cfg.get("numeric_specific_value")),
        "text": (columns_of(df, "text", exclude), cfg["categorical_method"], cfg.get("categorical_specific_value")),
        "datetime": (columns_of(df, "datetime", exclude), cfg["datetime_method"], cfg.get("datetime_specific_value")),
    }
    drop_cols = [n for cols, m, _ in groups.values() if m == "drop_rows" for n in cols]
    if drop_cols:
        df = missing.impute(df, drop_cols, "drop_rows")
    fitted = [n for cols, m, _ in groups.values() if m in _FITTED_FILLS for n in cols]
    counts = null_counts(df, fitted) if fitted else None
    for kind, (cols, method, value) in groups.items():
        if not cols or method in ("drop_rows", "none", None):
            continue
        if method in ("interpolate", "interpolation"):
            method = "interpolation"
        # Nothing needs to be fitted for a column without gaps.
        gaps = [n for n in cols if counts[1][n]] if method in _FITTED_FILLS else cols
        if gaps:
            df = missing.impute(df, gaps, method, value=value, order_by=order_by, counts=counts if method in _FITTED_FILLS else None)
        if kind == "numeric" and method in ("mean", "median"):
            df = df.withColumns({n: F.col(f"`{n}`").cast("double") for n in cols})
    return df


def apply_step(df: DataFrame, step: dict, order_by: str | None = None) -> DataFrame:
    kind = step.get("type")
    cfg = step.get("config") or {}
    exclude = [order_by] if order_by else []
    if kind == "load_file":
        return df
    if kind == "remove_duplicates":
        return remove_duplicates(df, order_by=order_by)
    if kind == "standardize_column_names":
        return standardize_column_names(df, cfg.get("method", "snake_case"), exclude=exclude)
    if kind == "clean_text_data":
        return clean_text(df, bool(cfg.get("trim_whitespace", False)), bool(cfg.get("remove_punctuation", False)),
                          bool(cfg.get("remove_numbers", False)), bool(cfg.get("remove_special_chars", False)),
                          exclude=exclude)
    if kind == "handle_missing":
        return handle_missing(df, cfg, order_by)
    if kind == "handle_outliers":
        method = cfg.get("method", "iqr")
        if method != "iqr":
            raise ValueError(f"unknown outlier method for the pipeline step: {method}")
        return outliers.clip_all(df, float(cfg.get("threshold", 1.5)), exclude=exclude, quantile_method="linear")
    if kind == "transform_skewed_data":
        return features.transform_skewed(df, cfg.get("right_skew_method", "log"),
                                         cfg.get("left_skew_method", "square"), exclude=exclude)
    if kind == "feature_scaling":
        return features.scale(df, cfg.get("method", "standard"), exclude=exclude)
    if kind == "categorical_encoding":
        method = cfg.get("method", "onehot")
        if method == "onehot":
            return features.onehot_names(df, exclude=exclude)
        if method == "hashing":
            return features.hashing_all(df, exclude=exclude)
        raise ValueError(f"unknown encoding method: {method}")
    raise ValueError(f"unknown step type: {kind!r}")


_FITTING = {"handle_missing", "handle_outliers", "transform_skewed_data", "feature_scaling", "categorical_encoding"}


def _costly(step: dict) -> bool:
    """Whether a step's work is worth storing: it cleans text or moves rows, as fills along the row order do."""
    methods = {v for k, v in (step.get("config") or {}).items() if k.endswith("_method")}
    return step["type"] in ("remove_duplicates", "clean_text_data") or \
        step["type"] == "handle_missing" and not methods.isdisjoint(("ffill", "bfill", "interpolate", "interpolation"))


def run_pipeline(df: DataFrame, spec: dict | str, order_by: str | None = None) -> DataFrame:
    """Apply a specification's steps in order.  NaN counts as missing throughout."""
    if isinstance(spec, str):
        spec = json.loads(spec)
    steps = spec.get("steps")
    if not isinstance(steps, list):
        raise ValueError("the specification has no steps list")
    for st in steps:
        if not isinstance(st, dict) or st.get("type") not in STEP_TYPES:
            raise ValueError(f"unknown step type: {st.get('type') if isinstance(st, dict) else st!r}")
    # The given table may be a long plan itself.  The last step's result is left to the caller.
    out, costly = nan_to_null(df), True
    for st in steps:
        if costly and st["type"] in _FITTING:
            out, costly = stored(out, "pipeline"), False
        out = apply_step(out, st, order_by)
        costly = costly or _costly(st)
    return out


def auto_clean(df: DataFrame, order_by: str | None = None) -> DataFrame:
    """The default cleaning sequence: snake-case names, deduplicate, trim text,
    drop columns under 30% filled, fill (median, mode, interpolation), clip at 1.5 IQR."""
    return run_pipeline(df, AUTO_CLEAN_SPEC, order_by=order_by)
