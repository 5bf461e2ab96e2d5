"""Count greedy longest-match subword tokens in linear time without materializing them (Song et al., 2021)."""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from holdfast.llm.corpus import valid_text_sql
from holdfast.llm.words import Words, rebatch_by_text_size

# The trie has separate roots for word-initial pieces and continuation pieces.
OPENING, CONTINUING, NOWHERE = 0, 1, -1
SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceCounter:
    """Counts subword tokens using a byte-level vocabulary trie with failure links.

    When a node has no edge for the next byte, greedy matching emits pieces and resumes from the remaining suffix.
    `popped` holds the number of emitted pieces and `failure` the node for that suffix, so no byte is read twice.
    """

    edges: list[dict[int, int]]
    failure: list[int]
    popped: list[int]

    @classmethod
    def of(
        cls, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ) -> "PieceCounter":
        """Build a counter from initial and continuation pieces. An empty initial piece is a word-boundary token."""
        edges, terminal_nodes = [{}, {}], set()
        for root, pieces in (
            (OPENING, initial_pieces),
            (CONTINUING, filter(None, continuation_pieces)),
        ):
            for piece in pieces:
                node = root
                for byte in piece:
                    if byte not in edges[node]:
                        edges[node][byte] = len(edges)
                        edges.append({})
                    node = edges[node][byte]
                terminal_nodes.add(node)

        failure = [
            CONTINUING if node in terminal_nodes else NOWHERE
            for node in range(len(edges))
        ]
        popped = [int(node in terminal_nodes) for node in range(len(edges))]
        queue = deque([CONTINUING, OPENING])
        while queue:
            parent = queue.popleft()
            queue.extend(edges[parent].values())
            for byte, node in edges[parent].items():
                if node in terminal_nodes:
                    continue
                fallback, count = failure[parent], popped[parent]
                while fallback != NOWHERE and byte not in edges[fallback]:
                    fallback, count = failure[fallback], count + popped[fallback]
                if fallback != NOWHERE:
                    failure[node], popped[node] = edges[fallback][byte], count
        return cls(edges, failure, popped)

    @classmethod
    def from_wordpiece(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> "PieceCounter":
        """Build a counter from a WordPiece vocabulary whose continuation pieces start with `prefix`."""
        pieces = list(pieces)
        initial_pieces = [
            piece.encode() for piece in pieces if piece and not piece.startswith(prefix)
        ]
        return cls.of(
            initial_pieces,
            [
                piece.removeprefix(prefix).encode()
                for piece in pieces
                if piece.startswith(prefix)
            ],
        )

    @classmethod
    def from_sentencepiece(cls, model_path: Path) -> "PieceCounter":
        """Build a counter from a SentencePiece model's vocabulary. Models with byte fallback have no unknown words."""
        processor = SentencePieceProcessor(model_file=str(model_path))
        initial_pieces = []
        continuation_pieces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                continuation_pieces.append(bytes.fromhex(piece[3:-1]))
            elif piece.startswith(SENTENCEPIECE_SPACE):
                initial_pieces.append(piece[1:].encode())
            elif not processor.is_control(piece_id) and not processor.is_unknown(
                piece_id
            ):
                continuation_pieces.append(piece.encode())
        return cls.of(initial_pieces, continuation_pieces)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, n_pieces = OPENING, 0
        for byte in word:
            while byte not in edges[node]:
                node, n_pieces = failure[node], n_pieces + popped[node]
                if node == NOWHERE:
                    return 0
            node = edges[node][byte]
        while node not in (CONTINUING, NOWHERE):
            node, n_pieces = failure[node], n_pieces + popped[node]
        return n_pieces if node == CONTINUING else 0


def count_tokens(documents: DataFrame, counter: PieceCounter) -> DataFrame:
    """Count subword tokens in each row's full `text`. Words are split on ASCII whitespace and have no length limit.

    Returns one row per input row, including duplicates: `doc_id`, `n_words`, `n_tokens`, and `n_unknown`, the number
    of out-of-vocabulary words, each counted as one token. Null or empty text has zero counts. Other columns are ignored.
    """
    broadcast_trie = documents.sparkSession.sparkContext.broadcast(
        (counter.edges, counter.failure, counter.popped)
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_pieces = PieceCounter(*broadcast_trie.value).count
        for batch in rebatch_by_text_size(batches):
            words = Words.of(batch["text"])
            piece_counts = np.fromiter(
                map(count_pieces, words.distinct_bytes()), np.int64
            )
            columns = [
                batch["doc_id"],
                words.counts,
                words.sums(np.maximum(piece_counts, 1)),
                words.sums(piece_counts == 0),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_words", "n_tokens", "n_unknown"]
            )

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{valid_text_sql('text')} AS text"
    )
    return texts.mapInArrow(
        count_batch_tokens,
        "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint",
    )
