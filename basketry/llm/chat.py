"""Pack conversations into prefix trees so that shared leading turns are stored and trained on once.

Spark range-partitions and sorts the conversations by their turns. This gives the depth-first order of the prefix
tree, so a task only has to keep the path to the previous conversation. Range partitioning also splits up a hot first
turn, such as a common system prompt, which is then repeated once per tree rather than once per conversation.
"""

from collections.abc import Iterator
from functools import partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from basketry.llm import chat_template
from basketry.llm.byte_bpe import BytePairCodec
from basketry.llm.chat_template import SPECIAL_TOKENS, Turn
from basketry.llm.kernels.batches import pack_token_ids
from basketry.llm.text import text_or_empty

_INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_NODE_FIELDS = {
    **_INTERVAL_FIELDS,
    "parent": pa.int32(),
    "n_conversations": pa.int32(),
    "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS)),
}
_TREE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "leaf": pa.int32()})
        ),
    }
)
_CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)
_ENCODE_BATCH_CONVERSATIONS = 2048


def build_prefix_trees(
    turns_df: DataFrame,
    codec: BytePairCodec,
    max_tokens: int = 16_384,
    max_conversations: int = 4096,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows and merge them into prefix trees, one row per training sequence.

    ``token_ids`` lists each node's tokens once, depth first; special token ids follow the codec's vocabulary.
    ``position_ids`` gives each token's position in its own conversation. ``loss_mask`` marks assistant text.
    A token attends to earlier tokens in its node and to the intervals in that node's ``ancestors``.
    ``n_conversations`` is a shared node's loss weight, and ``conversations`` maps each conversation to its last node.

    A sequence ends at either limit and may have several roots. A conversation longer than ``max_tokens`` gets its own
    sequence and is not truncated. Turns are ordered by ``turn``, nulls last, then by role and text; duplicate rows
    are kept as separate turns. A null role or text is treated as empty, rows with a null id form one conversation,
    and empty input produces no trees.
    """
    turn_struct = struct(
        col("turn").isNull(), "turn", text_or_empty("role"), text_or_empty("text")
    )
    sorted_turns = transform(
        sort_array(collect_list(turn_struct)),
        lambda turn: struct(turn["role"], turn["text"]),
    )
    conversations_df = turns_df.groupBy(col("conv_id").cast("bigint")).agg(
        sorted_turns.alias("turns")
    )
    turn_hashes = transform("turns", lambda turn: xxhash64(turn))
    build_trees = partial(
        _build_tree_batches,
        codec=codec,
        max_tokens=max_tokens,
        max_conversations=max_conversations,
    )
    return conversations_df.orderBy(turn_hashes, "conv_id").mapInArrow(
        build_trees, from_arrow_schema(_TREE_SCHEMA)
    )


def decode_prefix_trees(trees_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode prefix trees into one ``conv_id, formatted, turns, loss_text`` row per conversation.

    Each conversation is reconstructed from the tokens visible to its last token under the attention mask.
    ``loss_text`` is the unescaped text selected by the loss mask.
    """
    decode_trees = partial(
        _decode_tree_batches, codec=codec.with_control_strings(SPECIAL_TOKENS)
    )
    return (
        trees_df.select(_TREE_SCHEMA.names)
        .drop("position_ids")
        .mapInArrow(decode_trees, from_arrow_schema(_CONVERSATION_SCHEMA))
    )


class _PrefixTreeBuilder:
    """Incrementally builds one training sequence from conversations added in sorted order."""

    def __init__(self):
        self.size, self.conversations = 0, []
        self._nodes = []
        self._ids = []
        self._positions = []
        self._masks = []
        self._path: list[tuple[Turn, int]] = []

    def shared_turns(self, turns: list[Turn]) -> int:
        """Return the number of leading turns shared with the previous conversation."""
        return len(
            list(
                takewhile(
                    bool,
                    (
                        turn == path_turn
                        for turn, (path_turn, _) in zip(turns, self._path)
                    ),
                )
            )
        )

    def add(
        self,
        conv_id: int | None,
        turns: list[Turn],
        tokens: list[tuple[np.ndarray, np.ndarray]],
    ) -> None:
        """Append a node for each turn after the shared prefix. ``tokens`` holds each turn's token ids and loss mask."""
        prefix_length = self.shared_turns(turns)
        del self._path[prefix_length:]
        for turn, (ids, mask) in zip(turns[prefix_length:], tokens[prefix_length:]):
            parent = self._path[-1][1] if self._path else None
            ancestors = (
                [] if parent is None else _get_visible_intervals(self._nodes[parent])
            )
            position = sum(
                interval["end"] - interval["start"] for interval in ancestors
            )
            node_interval = {"start": self.size, "end": self.size + len(ids)}
            self._path.append((turn, len(self._nodes)))
            self._nodes.append(
                {
                    **node_interval,
                    "parent": parent,
                    "n_conversations": 0,
                    "ancestors": ancestors,
                }
            )
            self._ids.append(ids)
            self._masks.append(mask)
            self._positions.append(
                np.arange(position, position + len(ids), dtype=np.int32)
            )
            self.size += len(ids)
        for _, node_idx in self._path:
            self._nodes[node_idx]["n_conversations"] += 1
        self.conversations.append({"conv_id": conv_id, "leaf": self._path[-1][1]})

    def as_batch(self) -> pa.RecordBatch:
        """Return the sequence as a single-row record batch."""
        token_columns = (
            np.concatenate(chunks)
            for chunks in (self._ids, self._positions, self._masks)
        )
        return pa.record_batch(
            [[value] for value in (*token_columns, self._nodes, self.conversations)],
            schema=_TREE_SCHEMA,
        )


def _get_visible_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    *earlier, last = node["ancestors"] or [
        {"start": node["start"], "end": node["start"]}
    ]
    if last["end"] == node["start"]:
        return [*earlier, {"start": last["start"], "end": node["end"]}]
    return [*earlier, last, {"start": node["start"], "end": node["end"]}]


def _build_tree_batches(
    batches: Iterator[pa.RecordBatch],
    codec: BytePairCodec,
    max_tokens: int,
    max_conversations: int,
) -> Iterator[pa.RecordBatch]:
    tree = _PrefixTreeBuilder()
    for conv_id, turns, tokens in _tokenize_conversations(batches, codec):
        num_new_tokens = sum(len(ids) for ids, _ in tokens[tree.shared_turns(turns) :])
        is_full = (num_new_tokens and tree.size + num_new_tokens > max_tokens) or len(
            tree.conversations
        ) >= max_conversations
        if tree.conversations and is_full:
            yield tree.as_batch()
            tree = _PrefixTreeBuilder()
        tree.add(conv_id, turns, tokens)
    if tree.conversations:
        yield tree.as_batch()


def _tokenize_conversations(
    batches: Iterator[pa.RecordBatch], codec: BytePairCodec
) -> Iterator[tuple[int, list[Turn], list]]:
    """Yield each conversation's id and turns, with the token ids and loss mask of each turn."""
    special_ids = {
        token: np.array([codec.size + offset], np.int32)
        for offset, token in enumerate(SPECIAL_TOKENS)
    }
    batch_size = _ENCODE_BATCH_CONVERSATIONS
    for batch in (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    ):
        conversations = [
            [Turn(**turn) for turn in turns] for turns in batch["turns"].to_pylist()
        ]
        formatted = [
            [
                chat_template.format_turn_segments(turn, i == 0)
                for i, turn in enumerate(turns)
            ]
            for turns in conversations
        ]
        texts = list(
            {segment for turns in formatted for turn in turns for segment in turn}
            - special_ids.keys()
        )
        encoded = codec.encode_batch(pa.array(texts, pa.string())).to_pylist()
        ids_by_segment = special_ids | {
            text: np.frombuffer(ids, "<i4") for text, ids in zip(texts, encoded)
        }
        for conv_id, turns, segments_by_turn in zip(
            batch["conv_id"].to_pylist(), conversations, formatted
        ):
            yield conv_id, turns, [
                _masked(turn, [ids_by_segment[segment] for segment in segments])
                for turn, segments in zip(turns, segments_by_turn)
            ]


def _masked(turn: Turn, segment_ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    is_loss_segment = (np.arange(len(segment_ids)) == len(segment_ids) - 2) & (
        turn.role == "assistant"
    )
    return np.concatenate(segment_ids), np.repeat(
        is_loss_segment, [len(ids) for ids in segment_ids]
    )


def _decode_tree_batches(
    batches: Iterator[pa.RecordBatch], codec: BytePairCodec
) -> Iterator[pa.RecordBatch]:
    def decode_tokens(ids: np.ndarray, token_indices: list[np.ndarray]) -> list[str]:
        packed_ids = pack_token_ids(
            ids[np.concatenate(token_indices)],
            np.array([len(idx) for idx in token_indices]),
        )
        return codec.decode_batch(packed_ids).cast(pa.string()).to_pylist()

    for tree in (tree for batch in batches for tree in batch.to_struct_array()):
        ids, mask = (
            tree[name].values.to_numpy(zero_copy_only=False)
            for name in ("token_ids", "loss_mask")
        )
        nodes, conversations = tree["nodes"].as_py(), tree["conversations"].as_py()
        for chunk in (
            conversations[start : start + 64]
            for start in range(0, len(conversations), 64)
        ):
            visible_intervals = (
                _get_visible_intervals(nodes[conversation["leaf"]])
                for conversation in chunk
            )
            token_indices = [
                np.concatenate(
                    [
                        np.arange(interval["start"], interval["end"])
                        for interval in intervals
                    ]
                )
                for intervals in visible_intervals
            ]
            formatted = decode_tokens(ids, token_indices)
            escaped_loss_texts = decode_tokens(
                ids, [idx[mask[idx]] for idx in token_indices]
            )
            turns = map(chat_template.parse, formatted)
            loss_texts = map(chat_template.unescape, escaped_loss_texts)
            columns = [
                [conversation["conv_id"] for conversation in chunk],
                formatted,
                list(turns),
                list(loss_texts),
            ]
            yield pa.record_batch(columns, schema=_CONVERSATION_SCHEMA)
