"""Extract tag path, word and shape features from leaf blocks for the block labeller."""

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlehouse.llm.html_blocks import Block, Element
from candlehouse.llm.words import Words, letter_or_digit

PATH_SLOTS = 1 << 15
WORD_SLOTS = 128
SHAPES = 10


@dataclass(frozen=True)
class BlockFeatures:
    """Block features for a batch of pages, concatenated in page order.

    Block ``b`` has tag path id ``paths[b]``. Path ``p`` is a set of hashed tags and class tokens:
    the next ``path_sizes[p]`` entries of ``path_slots``, plus those inherited from the earlier path
    ``path_parents[p]`` (-1 if none). This keeps the cost per block independent of nesting depth.
    """

    page_sizes: np.ndarray
    paths: np.ndarray
    path_parents: np.ndarray
    path_sizes: np.ndarray
    path_slots: np.ndarray
    vectors: np.ndarray


def block_features(pages: Sequence[Sequence[Block]]) -> BlockFeatures:
    """Featurize all blocks. A ``vectors`` row has hashed word frequencies, then shape features."""
    blocks = list(chain.from_iterable(pages))
    path_ids, tree = _build_tag_paths(blocks)
    slots = [
        sorted(zlib.crc32(token.encode()) % PATH_SLOTS for token in tokens)
        for _, tokens in tree
    ]

    texts = pa.array([block.text for block in blocks], pa.large_string())
    words = Words(pc.ascii_lower(texts), letter_or_digit)
    num_features = WORD_SLOTS + SHAPES
    flat_indices = words.texts() * num_features + (words.hashes & WORD_SLOTS - 1).view(
        np.int64
    )
    vectors = np.bincount(flat_indices, minlength=len(blocks) * num_features).astype(
        np.float32
    )
    vectors = (
        vectors.reshape(-1, num_features)
        / np.maximum(words.counts, 4, dtype=np.float32)[:, None]
    )
    vectors[:, WORD_SLOTS:] = np.reshape(
        [*chain.from_iterable(map(_shape_features, pages))], (-1, SHAPES)
    )
    return BlockFeatures(
        np.fromiter(map(len, pages), int),
        np.array(path_ids, int),
        np.array([parent for parent, _ in tree], int),
        np.fromiter(map(len, slots), int),
        np.fromiter(chain.from_iterable(slots), int),
        vectors,
    )


def _build_tag_paths(
    blocks: Sequence[Block],
) -> tuple[list[int], list[tuple[int, frozenset[str]]]]:
    """Return each block's path id, and each path as a (parent id, added features) pair.

    Blocks are in document order, so each element is pushed and popped once. This can't be done
    during parsing, because a form's kind depends on the content after its start tag.
    """
    path_ids, path_to_id, inherited = [], {}, set()
    ancestors: dict[Element | None, tuple[int, frozenset[str]]] = {
        None: (-1, frozenset())
    }
    for block in blocks:
        unvisited, element = [], block.element
        while element not in ancestors:
            unvisited.append(element)
            element = element.parent
        while next(reversed(ancestors)) is not element:
            _, (_, added) = ancestors.popitem()
            inherited -= added
        path_id = ancestors[element][0]
        for element in reversed(unvisited):
            if added := _element_features(element) - inherited:
                path_id = path_to_id.setdefault((path_id, added), len(path_to_id))
                inherited |= added
            ancestors[element] = path_id, added
        leaf = frozenset([f"leaf {block.element.kind}"])
        path_ids.append(path_to_id.setdefault((path_id, leaf), len(path_to_id)))
    return path_ids, list(path_to_id)


def _element_features(element: Element) -> frozenset[str]:
    """Return tag and class features, skipping top-level elements, which describe the whole page."""
    is_top_level = element.kind in ("", "html", "body")
    return frozenset(() if is_top_level else (f"<{element.kind}>", *element.names))


def _shape_features(page: Sequence[Block]) -> list[tuple]:
    """Return length, link density, punctuation and relative position features for each block."""
    containers = [block.element.parent or block.element for block in page]
    max_chars = max((container.chars for container in containers), default=1)
    padded = [None, *containers, None]
    return [
        (
            min(math.log(len(block.text)), 7) / 2 - 2,
            min(block.link_chars / len(block.text), 1),
            block.text[-1] in ".!?",
            "©" in block.text,
            container.chars / max_chars,
            container is prev_container,
            container is next_container,
            math.tanh(container.depth - prev_container.depth) if prev_container else 0,
            prev_container is None,
            next_container is None,
        )
        for block, prev_container, container, next_container in zip(
            page, padded, containers, padded[2:]
        )
    ]
