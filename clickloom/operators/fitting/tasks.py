"""Functions that Spark applies to each group of rows during fitting, and their output schemas.

Every DataFrame starts with a ``model`` column, a struct of the model's key columns and its optimizer
``options``. The schemas below list the remaining columns.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from clickloom.functions.tokens import BIAS
from clickloom.operators.fitting.solver import (
    DEFAULT_VARIANTS,
    Counts,
    Evaluation,
    Optimizer,
    Shard,
    Variant,
    Variants,
)

# A task's grouping key: the model, the shard or slice ID (sharded fits only), and the task ID.
Key = tuple[pa.Scalar, ...]

_ID, _NUMBER, _BYTES = pa.int64(), pa.float64(), pa.binary()
_NUMBERS, _TOKENS = pa.list_(_NUMBER), pa.list_(pa.string())

_SHARD_TOTALS = {"rows": _NUMBER, "clicks": _NUMBER, "rare_rows": _NUMBER}
SHARDS_SCHEMA = pa.schema(
    {"shard": _ID, "packed": _BYTES, **_SHARD_TOTALS, "n": _NUMBERS, "tokens": _TOKENS}
)
NEW_SLICES_SCHEMA = pa.schema({"slice": _ID, "state": _BYTES, "tokens": _TOKENS})
SLICES_SCHEMA = pa.schema(
    {
        "slice": _ID,
        "state": _BYTES,
        "summary": _NUMBERS,
        "coeffs": _NUMBERS,
        "converged": pa.bool_(),
    }
)
WEIGHTS_SCHEMA = pa.schema(
    {
        "shard": _ID,
        "slice": _ID,
        "bias": _NUMBER,
        "slots": pa.list_(pa.int32()),
        "coeffs": _NUMBERS,
    }
)
GRADIENTS_SCHEMA = pa.schema(
    {
        "slice": _ID,
        "shard": _ID,
        "loss": _NUMBER,
        "bias": _NUMBER,
        "residual": _NUMBER,
        "per_token": _NUMBERS,
    }
)


def coefficient_schema(variants: Iterable[str]) -> pa.Schema:
    return pa.schema(
        {
            "token": pa.string(),
            **dict.fromkeys(variants, _NUMBER),
            "converged": pa.bool_(),
        }
    )


def spark_schema(source_df: DataFrame, arrow_schema: pa.Schema) -> StructType:
    """Build a Spark schema with the ``model`` field of ``source_df`` followed by the fields of ``arrow_schema``."""
    return StructType(
        [source_df.schema["model"], *from_arrow_schema(arrow_schema)]
    ).toNullable()


@dataclass
class Slice:
    """A subset of a model's coefficients and their mapping to the shards that use them.

    The entries for shard ``i`` run from ``offsets[i]`` to ``offsets[i + 1]``. Each maps a token's
    index in the shard (``slots``) to its index in the optimizer's coefficients (``places``).
    """

    optimizer: Optimizer
    offsets: np.ndarray
    slots: np.ndarray
    places: np.ndarray

    @staticmethod
    def resume(state: pa.BinaryScalar, summary: pa.ListScalar) -> "Slice":
        """Deserialize a slice and advance its optimizer using the model's latest summary, if any."""
        model_slice = cloudpickle.loads(state.as_buffer())
        if summary.is_valid:
            model_slice.optimizer.advance(summary.values.to_numpy())
        return model_slice


def fit_unsharded(
    optimizer_cls: type[Optimizer],
    model: pa.Scalar,
    rows: Iterable[pa.RecordBatch],
    variants: Variants = DEFAULT_VARIANTS,
) -> Iterator[pa.RecordBatch]:
    """Fit all variants of a model whose training data is known to fit in a single task."""
    full_shard, tokens = Shard.encode(rows)
    variant_weights = allocate_weights(variants, len(tokens))
    converged = True
    for name, variant in variants.items():
        shard, used_mask = full_shard.only(variant).renumbered()
        if not len(shard.slots):
            continue
        optimizer = optimizer_cls(
            shard.count(), owns_bias=True, **variant.options(model)
        )
        while not optimizer.done:
            optimizer.advance(optimizer.summarize(shard.evaluate(*optimizer.weights())))
        converged &= optimizer.converged
        if optimizer.has_optimum:
            variant_weights[name][np.append(True, used_mask)] = _get_fitted_weights(
                optimizer
            )
    return coefficients(model, prepend_bias(tokens), variant_weights, converged)


def allocate_weights(
    variants: Variants, num_tokens: int
) -> dict[str, np.ma.MaskedArray]:
    """Allocate a fully masked array for each variant's bias and coefficients."""
    return {
        name: np.ma.masked_array(np.zeros(1 + num_tokens), True) for name in variants
    }


def coefficients(
    model: pa.Scalar,
    tokens: pa.Array,
    variant_weights: dict[str, np.ma.MaskedArray],
    converged: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield coefficient rows for the ``tokens`` that have a weight in at least one variant."""
    columns = {
        name: pa.array(weights.data + 0.0, mask=np.ma.getmaskarray(weights))
        for name, weights in variant_weights.items()
    }
    has_weight = ~np.all(
        [np.ma.getmaskarray(weights) for weights in variant_weights.values()], axis=0
    )
    if has_weight.any():
        yield _rows(
            coefficient_schema(variant_weights),
            model,
            token=tokens,
            **columns,
            converged=converged,
        ).filter(has_weight)


def pack_shard(
    variants: Variants, key: Key, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode and serialize a shard once, so later passes avoid string processing.

    A token is rare in all variants if its row count is at most the sum of ``rare_rows`` over the model's shards.
    """
    model, shard_id, _ = key
    shard, tokens = Shard.encode(rows)

    def get_scaled_l2(variant: Variant) -> float:
        options = variant.options(model)
        train_shard = shard.only(Variant(without_fold=variant.without_fold))
        return (
            0.0
            if options.get("l1")
            else options.get("l2", 0.0) * train_shard.copies.sum()
        )

    yield _serialize_shard(
        model,
        shard_id,
        shard,
        tokens,
        min(map(get_scaled_l2, variants.values())) / max(shard.slots.shape[1], 1),
    )


def pack_in_place(
    variants: Variants,
    shard_bytes: int,
    task_count: int,
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack one task's rows for a single model into shards of about ``shard_bytes`` of input each."""
    bytes_read = 0

    def assign_chunk(batch: pa.RecordBatch) -> int:
        nonlocal bytes_read
        byte_offset, bytes_read = bytes_read, bytes_read + batch.nbytes
        return byte_offset // shard_bytes

    for chunk_index, (_, batches) in enumerate(
        groupby(filter(len, rows), assign_chunk)
    ):
        first_batch = next(batches)
        model, task_id = first_batch["model"][0], first_batch["task"][0]
        shard_id = pa.scalar(chunk_index * task_count + task_id.as_py(), _ID)
        yield from pack_shard(
            variants, (model, shard_id, task_id), chain([first_batch], batches)
        )


def narrow_shards(
    variant: Variant, shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter packed shards to the rows and tokens used by a variant."""
    for batch in shards:
        for model, shard_id, packed, tokens in zip(
            batch["model"], batch["shard"], batch["packed"], batch["tokens"]
        ):
            shard, used_mask = (
                cloudpickle.loads(packed.as_buffer()).only(variant).renumbered()
            )
            if len(shard.slots):
                yield _serialize_shard(
                    model, shard_id, shard, tokens.values.filter(used_mask), 0.0
                )


def _serialize_shard(
    model: pa.Scalar,
    shard_id: pa.Scalar,
    shard: Shard,
    tokens: pa.Array,
    rare_rows: float,
) -> pa.RecordBatch:
    num_rows, num_clicks, token_counts = shard.count()
    totals = {"rows": num_rows, "clicks": num_clicks, "rare_rows": rare_rows}
    return _rows(
        SHARDS_SCHEMA,
        model,
        shard=shard_id,
        packed=cloudpickle.dumps(shard),
        **totals,
        n=token_counts,
        tokens=_to_single_list_array(tokens),
    )


def init_slice(
    optimizer_cls: type[Optimizer], variant: Variant, key: Key, token_usage: pa.Table
) -> pa.Table:
    """Initialize a slice's optimizer from the per-shard usage of its tokens."""
    model, slice_id, _ = key
    token_usage = token_usage.drop_columns("model").sort_by(
        [("shard", "ascending"), ("slot", "ascending")]
    )
    num_rows, num_clicks, num_shards = (
        token_usage[name][0].as_py() for name in ("rows", "clicks", "shards")
    )
    encoded_tokens = token_usage["token"].combine_chunks().dictionary_encode()
    coeff_indices = encoded_tokens.indices.to_numpy()
    tokens = prepend_bias(encoded_tokens.dictionary)

    counts = Counts(
        num_rows, num_clicks, np.bincount(coeff_indices, token_usage["n"].to_numpy())
    )
    optimizer = optimizer_cls(
        counts, owns_bias=slice_id.as_py() == 0, **variant.options(model)
    )
    offsets = np.searchsorted(
        token_usage["shard"].to_numpy(), np.arange(num_shards + 1)
    )
    state = cloudpickle.dumps(
        Slice(optimizer, offsets, token_usage["slot"].to_numpy(), coeff_indices)
    )
    return pa.table(
        _rows(
            NEW_SLICES_SCHEMA,
            model,
            slice=slice_id,
            state=state,
            tokens=_to_single_list_array(tokens),
        )
    )


def send_weights(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit the next weights to evaluate for every shard of each model that is still training."""
    for batch in slices:
        for model, slice_id, state, summary in zip(
            batch["model"], batch["slice"], batch["state"], batch["summary"]
        ):
            model_slice = Slice.resume(state, summary)
            if not model_slice.optimizer.done:
                bias, coeffs = model_slice.optimizer.weights()
                shard_ids = pa.array(np.arange(len(model_slice.offsets) - 1))
                slots = _to_list_array(model_slice.offsets, model_slice.slots)
                shard_coeffs = _to_list_array(
                    model_slice.offsets, coeffs[model_slice.places]
                )
                yield _rows(
                    WEIGHTS_SCHEMA,
                    model,
                    shard=shard_ids,
                    slice=slice_id,
                    bias=bias,
                    slots=slots,
                    coeffs=shard_coeffs,
                )


def evaluate_shard(key: Key, packed: pa.Table, weights: pa.Table) -> pa.Table:
    """Evaluate the weights on a shard and return the partial gradient for each slice."""
    model, shard_id, _ = key
    if not packed or not weights:
        return pa.table({})
    shard = cloudpickle.loads(packed["packed"][0].as_buffer())
    [weight_batch] = weights.sort_by("slice").combine_chunks().to_batches()
    slots = weight_batch["slots"].flatten().to_numpy()
    coeffs = np.empty(shard.size)
    coeffs[slots] = weight_batch["coeffs"].flatten().to_numpy()
    evaluation = shard.evaluate(weight_batch["bias"].to_numpy().sum(), coeffs)
    gradients = evaluation._replace(
        per_token=_to_list_array(
            weight_batch["slots"].offsets, evaluation.per_token[slots]
        )
    )
    return pa.table(
        _rows(
            GRADIENTS_SCHEMA,
            model,
            slice=weight_batch["slice"],
            shard=shard_id,
            **gradients._asdict(),
        )
    )


def update_slice(key: Key, stored: pa.Table, gradients: pa.Table) -> pa.Table:
    """Aggregate the shard gradients into a slice summary, or return the final ``coeffs`` if the slice is done."""
    model, slice_id, _ = key
    model_slice = Slice.resume(stored["state"][0], stored["summary"][0])
    if not model_slice.optimizer.has_optimum:
        return pa.table({})
    if model_slice.optimizer.done:
        coeffs = _get_fitted_weights(model_slice.optimizer)
        converged = model_slice.optimizer.converged
        return pa.table(
            _rows(
                SLICES_SCHEMA, model, slice=slice_id, coeffs=coeffs, converged=converged
            )
        )
    sorted_gradients = gradients.sort_by("shard")
    sums = (
        sorted_gradients[name].to_numpy().sum() for name in ("loss", "bias", "residual")
    )
    token_residuals = np.bincount(
        model_slice.places,
        sorted_gradients["per_token"].combine_chunks().flatten().to_numpy(),
    )
    summary = model_slice.optimizer.summarize(Evaluation(*sums, token_residuals))
    return pa.table(
        _rows(
            SLICES_SCHEMA,
            model,
            slice=slice_id,
            state=cloudpickle.dumps(model_slice),
            summary=summary,
        )
    )


def _get_fitted_weights(optimizer: Optimizer) -> np.ndarray:
    # Adding zero normalizes -0.0 to 0.0, which keeps model files readable.
    return np.hstack(optimizer.weights()) + 0.0


def prepend_bias(tokens: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array([BIAS]), tokens.cast(pa.string())])


def _to_list_array(offsets, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return _to_list_array([0, len(values)], values)


def _rows(schema: pa.Schema, model: pa.Scalar, /, **values) -> pa.RecordBatch:
    """Build a record batch. Arrow arrays become columns, other values repeat in every row, and omitted fields are null."""
    arrays = {
        name: value for name, value in values.items() if isinstance(value, pa.Array)
    }
    num_rows = max(map(len, arrays.values()), default=1)

    def build_column(field: pa.Field) -> pa.Array:
        if field.name in arrays:
            return arrays[field.name]
        return pa.repeat(pa.scalar(values.get(field.name), field.type), num_rows)

    model_col = pa.repeat(model, num_rows).cast(_make_nullable(model.type))
    return pa.record_batch(
        [model_col, *map(build_column, schema)], ["model", *schema.names]
    )


def _make_nullable(dtype: pa.DataType) -> pa.DataType:
    return (
        pa.struct({field.name: _make_nullable(field.type) for field in dtype})
        if pa.types.is_struct(dtype)
        else dtype
    )
