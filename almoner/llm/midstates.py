"""Bounded-size Merkle subtrees that cache the SHA-256 midstate before each child.

A parent's digest is the SHA-256 of its children's concatenated hex digests. While hashing, the
state is copied before each child's *slot*. To recompute the parent with a different child, hashing
resumes from that slot's midstate with the new child and its right siblings; the left siblings are
not rehashed.

A *proof* serializes a node's slots bottom-up, each as ``<left siblings>.<right siblings>/``.
"""

import hashlib
from typing import Any, NamedTuple


class Slot(NamedTuple):
    before: Any
    right: bytes


class Path(NamedTuple):
    """A Merkle path: the slots from a node up to the root."""

    slots: tuple[Slot, ...] = ()
    proof: bytes = b""

    @classmethod
    def of(cls, proof: bytes) -> "Path":
        steps = (step.split(b".") for step in proof.split(b"/")[:-1])
        return cls(
            tuple(Slot(hashlib.sha256(left), right) for left, right in steps), proof
        )

    def fold(self, digest: bytes) -> bytes:
        """Recompute the root with ``digest`` at this node and all siblings unchanged."""
        for midstate, right in self.slots:
            state = midstate.copy()
            state.update(digest + right)
            digest = state.hexdigest().encode()
        return digest


class Tile:
    """A subtree over consecutive nodes, hashed in chunks of ``fanout`` up to its root, ``top``.

    A single-node chunk is hashed like any other. Hashing continues until one node remains, and for
    at least ``height`` levels, so that the last tile of a larger tree is as tall as the others.
    """

    def __init__(self, digests: list[bytes], fanout: int, height: int = 0):
        self._fanout = fanout
        self._levels: list[list[tuple[Slot, bytes]]] = []
        while len(digests) > 1 or len(self._levels) < height:
            self._levels.append([])
            chunks = (
                digests[start : start + fanout]
                for start in range(0, len(digests), fanout)
            )
            digests = [self._parent(children) for children in chunks]
        (self.top,) = digests

    def paths(self, top_path: Path = Path()) -> list[Path]:
        """Return each node's path, given the path of ``top``. Ancestor slots are shared."""
        paths = [top_path]
        for level in reversed(self._levels):
            parents = (paths[i // self._fanout] for i in range(len(level)))
            paths = [
                Path((slot, *parent.slots), step + parent.proof)
                for (slot, step), parent in zip(level, parents)
            ]
        return paths

    def _parent(self, children: list[bytes]) -> bytes:
        state = hashlib.sha256()
        for i, child in enumerate(children):
            left = b"".join(children[:i])
            right = b"".join(children[i + 1 :])
            self._levels[-1].append(
                (Slot(state.copy(), right), b"%b.%b/" % (left, right))
            )
            state.update(child)
        return state.hexdigest().encode()
