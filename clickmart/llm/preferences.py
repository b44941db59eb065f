"""Convert pairs of chosen and rejected conversations into preference training examples."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    coalesce,
    collect_set,
    expr,
    format_string,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from tokenizers import Tokenizer

from clickmart.llm.arrays import (
    from_byte_buffer,
    build_list_array,
    to_byte_buffer,
    lengths_to_offsets,
)
from clickmart.llm.batches import (
    LARGE_SLICE_BYTES,
    split_batch,
    unused_name,
    whole_text,
    with_arrow_columns,
)
from clickmart.llm.chunks import find_chunk_boundaries, is_plain_byte_level
from clickmart.llm.tables import broadcast_if_small, resolve_vocabulary_path
from clickmart.operators.joins import lookup_join
from clickmart.operators.sequences import with_running_aggregates
from clickmart.session import materialize

# The ChatML template: TURN_START, role, newline, text, TURN_END, newline.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"
UNKNOWN_ROLE = "unknown"

# Encodings from `tokenizers` use a lot of memory, so limit the input size of each call.
_LIBRARY_BYTES = 1 << 17

_IDS = pa.list_(pa.int32())
_TOKEN_SCHEMA = (
    "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected_ids array<int>, rejected_mask array<boolean>"
)


def collect_conversations(turns: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Group (`turn`, `role`, `text`) rows by `conv_id` into an ordered `turns` array of (`role`, `text`) structs.

    Each output row holds at most `turns_per_part` turns. Longer conversations are sorted across multiple tasks and
    split into rows with a zero-based `part` index. Input rows are deduplicated. Ties on turn number are broken by
    role and text, and nulls sort first. A turn with a null `conv_id` becomes its own conversation.
    """
    sort_cols = ["turn", "role", "text"]
    turns = turns.select("conv_id", *sort_cols)
    long_conv_ids = (
        turns.groupBy("conv_id")
        .count()
        .where(F.col("count") > turns_per_part)
        .select("conv_id")
    )
    long_conv_ids = broadcast_if_small(materialize(long_conv_ids))
    long_convs = materialize(
        lookup_join(turns, long_conv_ids, "conv_id", "left_semi").distinct()
    )
    numbered = with_running_aggregates(
        long_convs, "conv_id", sort_cols, place=(F.sum, lit(1))
    )
    split_convs = numbered.withColumn(
        "part", expr(f"(place - 1) div {turns_per_part}")
    ).drop("place")
    short_convs = lookup_join(turns, long_conv_ids, "conv_id", "left_anti").withColumn(
        "part", lit(0)
    )

    turn = struct(*sort_cols)
    null_id_key = when(F.col("conv_id").isNull(), turn).alias("stray")
    sorted_turns = transform(
        sort_array(collect_set(turn)), lambda entry: entry.dropFields("turn")
    )
    return (
        short_convs.unionByName(split_convs)
        .groupBy("conv_id", "part", null_id_key)
        .agg(sorted_turns.alias("turns"))
        .drop("stray")
    )


def format_preferences(
    pairs: DataFrame,
    vocabulary: str | os.PathLike | None = None,
    chosen: str = "chosen",
    rejected: str = "rejected",
    parts_of: str | None = None,
) -> DataFrame:
    """Split each pair of (`role`, `text`) turn arrays into a prompt (the longest common prefix) and two completions.

    Adds `n_prompt_turns`; the rendered `prompt`, `chosen_completion` and `rejected_completion`; their token ids
    `prompt_ids`, `chosen_ids` and `rejected_ids`; and the loss masks `chosen_mask` and `rejected_mask`, which are true
    for the assistant's text and end-of-turn tokens. `is_trainable` is true if both completions contain such tokens.

    Identical conversations go entirely into the prompt, and a conversation that is a prefix of the other has an empty
    completion. Null conversations and null texts are treated as empty, and null roles become `unknown`.

    Rows are processed independently unless `parts_of` names the id column of pairs split across rows by `part`, as in
    the output of `collect_conversations`. The common prefix then spans parts, and concatenating a pair's parts gives
    its full texts, ids and masks.
    """
    chosen_col = unused_name("chosen")
    rejected_col = unused_name("rejected")
    pairs = pairs.withColumns(
        {chosen_col: _fill_null_turns(chosen), rejected_col: _fill_null_turns(rejected)}
    )
    turn_matches = array_append(
        zip_with(chosen_col, rejected_col, lambda a, b: a.eqNullSafe(b)), False
    )
    pairs = pairs.withColumn(
        "n_prompt_turns", (array_position(turn_matches, False) - 1).cast("int")
    )
    if parts_of:
        pairs = _end_prompts_at_divergence(
            pairs, parts_of, F.col(chosen_col) != F.col(rejected_col)
        )

    prefix_len = F.col("n_prompt_turns")
    segments = [
        F.slice(chosen_col, 1, prefix_len),
        *(
            F.slice(col, prefix_len + 1, size(col))
            for col in (chosen_col, rejected_col)
        ),
    ]
    rendered = pairs.withColumns(
        dict(
            zip(
                ("prompt", "chosen_completion", "rejected_completion"),
                map(_render_turns, segments),
            )
        )
    )
    tokenizer = load_chat_tokenizer(vocabulary)
    use_chunking = is_plain_byte_level(json.loads(tokenizer.to_str()))

    def tokenize(*columns: pa.Array) -> list[pa.Array]:
        ids, masks = _tokenize_conversations(
            tokenizer, pa.concat_arrays(columns), use_chunking
        )
        prompt_slice, chosen_slice, rejected_slice = (
            slice(i * len(column), (i + 1) * len(column))
            for i, column in enumerate(columns)
        )
        return [
            ids[prompt_slice],
            ids[chosen_slice],
            masks[chosen_slice],
            ids[rejected_slice],
            masks[rejected_slice],
        ]

    is_trainable = array_contains("chosen_mask", True) & array_contains(
        "rejected_mask", True
    )
    tokenized = with_arrow_columns(
        rendered, segments, tokenize, _TOKEN_SCHEMA, LARGE_SLICE_BYTES
    )
    return tokenized.withColumn("is_trainable", is_trainable).drop(
        chosen_col, rejected_col
    )


def load_chat_tokenizer(vocabulary: str | os.PathLike | None = None) -> Tokenizer:
    """Load a `tokenizers` vocabulary and register the two ChatML special tokens, using the next free ids if missing."""
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(vocabulary, "byte_bpe_50k.json"))
    )
    tokenizer.add_special_tokens([TURN_START, TURN_END])
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _end_prompts_at_divergence(
    parts: DataFrame, pair_id_col: str, is_divergent: Column
) -> DataFrame:
    """Set `n_prompt_turns` to 0 after a pair's first divergent part, even if later turns match again."""
    join_key = unused_name("pair")
    divergence_col = unused_name("fork")
    parts = parts.withColumn(join_key, F.col(pair_id_col))
    divergences = parts.groupBy(join_key).agg(
        F.min(when(is_divergent, F.col("part"))).alias(divergence_col),
        F.max("part").alias("last"),
    )
    early_divergences = materialize(
        divergences.where(F.col(divergence_col) < F.col("last")).drop("last")
    )
    prefix_len = when(F.col("part") > F.col(divergence_col), 0).otherwise(
        F.col("n_prompt_turns")
    )
    joined = lookup_join(parts, broadcast_if_small(early_divergences), join_key, "left")
    return joined.withColumn("n_prompt_turns", prefix_len).drop(
        join_key, divergence_col
    )


def _fill_null_turns(conversation_col: str) -> Column:
    def fill_nulls(turn: Column) -> Column:
        role = whole_text(coalesce(turn["role"], lit(UNKNOWN_ROLE)))
        return struct(role.alias("role"), whole_text(turn["text"]).alias("text"))

    return coalesce(transform(conversation_col, fill_nulls), array())


def _render_turns(turns: Column) -> Column:
    template = f"{TURN_START}%s\n%s{TURN_END}\n"
    return array_join(
        transform(
            turns, lambda turn: format_string(template, turn["role"], turn["text"])
        ),
        "",
    )


def _tokenize_conversations(
    tokenizer: Tokenizer, conversations: pa.ListArray, use_chunking: bool
) -> tuple[pa.Array, pa.Array]:
    """Return token ids and loss masks. Turn segments are encoded separately so no token crosses a mask boundary."""
    roles, texts = conversations.flatten().flatten()
    turn_cnt = len(roles)
    special_ids = map(tokenizer.token_to_id, (TURN_START, TURN_END))
    start_ids, end_ids = (
        pa.array([[token_id]] * turn_cnt, _IDS) for token_id in special_ids
    )
    newlines = pa.repeat("\n", turn_cnt)
    role_ids, text_ids, newline_ids = (
        _encode(tokenizer, segment, use_chunking)
        for segment in (roles, texts, newlines)
    )

    template = [start_ids, role_ids, newline_ids, text_ids, end_ids, newline_ids]
    template_mask = [False, False, False, True, True, False]
    segments = pa.concat_arrays(template).take(
        np.arange(len(template) * turn_cnt).reshape(len(template), -1).T.ravel()
    )
    loss_mask = np.outer(
        pc.equal(roles, TRAINED_ROLE).to_numpy(zero_copy_only=False), template_mask
    ).ravel()

    offsets = segments.offsets.to_numpy()[
        len(template) * lengths_to_offsets(conversations.value_lengths().to_numpy())
    ]
    return build_list_array(segments.values, offsets), build_list_array(
        np.repeat(loss_mask, segments.value_lengths().to_numpy()), offsets
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array, use_chunking: bool) -> pa.ListArray:
    tokenizer.encode_special_tokens = True  # Treat special tokens in the input as plain text to prevent turn injection.
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs a task on every core.
    data, offsets = to_byte_buffer(texts)
    boundaries = (
        find_chunk_boundaries(data, offsets) if use_chunking else np.unique(offsets)
    )
    chunks = from_byte_buffer(data, boundaries).dictionary_encode()
    encoded = [pa.array([], _IDS)]
    for (batch,) in split_batch(
        [chunks.dictionary.view(pa.large_string())], _LIBRARY_BYTES
    ):
        encodings = tokenizer.encode_batch_fast(
            batch.tolist(), add_special_tokens=False
        )
        encoded.append(pa.array([encoding.ids for encoding in encodings], _IDS))
    ids = pa.concat_arrays(encoded).take(chunks.indices)
    return build_list_array(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
    )
