"""State machines for BPE encoding and for incremental UTF-8 decoding of a token stream."""

import marshal
from array import array

import numpy as np

from registrum.llm.support.arrays import Ragged, sizes_to_offsets, concat_ranges

# Above this many states, the transducer clears its state cache and rebuilds it on demand.
MAX_STATES = 220_000

_END = 256
_SYMBOL_BITS = 9
_TABLE_BITS = 21
_FEW_PIECES = 16

TokenIds = tuple[int, ...]

# A candidate tokenization of the pending bytes: the start offset of its last, incomplete token,
# followed by the ids of the preceding tokens.
Reading = tuple[int, ...]


class BpeTransducer:
    """Byte-pair encoding as a lazily determinised finite-state transducer.

    A token sequence is the BPE encoding of its bytes if and only if the same holds for every
    adjacent pair. A nondeterministic automaton can therefore traverse the vocabulary prefixes and
    end a token wherever it is compatible with the previous one. A deterministic state is the set of
    remaining candidate tokenizations, and a token is emitted as soon as it is common to all of
    them. No merge can cross that boundary any more, so the pending bytes after it identify the
    state. Their length is bounded for a given vocabulary (Berglund and van der Merwe, NCMA 2023),
    so the number of states is finite.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._prefixes = {
            token[:end] for token in ranks for end in range(2, len(token) + 1)
        }
        self._halves: dict[bytes, tuple[bytes, bytes]] = {}
        self._keys, self._moves = np.zeros((1 << _TABLE_BITS, 2), np.int64).T
        self._forget()

    def encode(self, pieces: Ragged) -> Ragged:
        """Encode pieces as token ids, one byte per vectorized step. Pieces must be non-empty."""
        if len(self._states) > MAX_STATES or len(self._outputs) > 16 * MAX_STATES:
            self._forget()
        # A piece's first byte never emits output, so its slot is reused to end the previous piece.
        starts = pieces.offsets[:-1]
        symbols = np.append(pieces.values, np.int16(_END))
        outputs = np.zeros(len(symbols), np.int32)
        positions = starts + 1
        states = self._moves_for(symbols[starts].astype(np.int64)) >> 32
        symbols[starts] = _END
        while len(positions) > _FEW_PIECES:
            transitions = self._moves_for(states << _SYMBOL_BITS | symbols[positions])
            outputs[positions], states = transitions.astype(np.int32), transitions >> 32
            active = (states > 0).nonzero()
            positions = positions[active] + 1
            states = states[active]
        for start, state in zip(positions.tolist(), states.tolist()):
            for pos, symbol in enumerate(symbols.data[start:], start):
                state, outputs[pos] = divmod(
                    self._move(state << _SYMBOL_BITS | symbol), 1 << 32
                )
                if not state:
                    break

        emit_positions = np.flatnonzero(outputs > 0)
        pool = np.frombuffer(self._outputs, np.int32)
        counts = pool[outputs[emit_positions]]
        ids = pool[concat_ranges(outputs[emit_positions] + 1, counts)]
        return Ragged(
            ids, sizes_to_offsets(counts)[np.cumsum(outputs > 0)[pieces.offsets]]
        )

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any state built so far."""
        return max(map(len, self._numbers), default=0)

    def _forget(self) -> None:
        """Reset to just the start state (id 0) and the empty output."""
        # A state holds its pending bytes, candidate tokenizations and final output. It is
        # serialised because that takes far less memory.
        self._states = [marshal.dumps((b"", (), ()))]
        self._numbers: dict[bytes, int] = {}
        self._outputs = array("i", [0])
        # A fixed-size table caches transitions. The upper 32 bits hold the target state, and the
        # lower 32 an offset into ``_outputs``, where the token count is followed by the token ids.
        self._keys.fill(-1)

    def _moves_for(self, keys: np.ndarray) -> np.ndarray:
        """Look up the transitions for an array of packed (state, symbol) keys."""
        slots = _cache_slot(keys)
        slots += self._keys[slots] != keys
        transitions = self._moves[slots]
        cache_misses = np.flatnonzero(self._keys[slots] != keys)
        transitions[cache_misses] = [
            self._move(key) for key in keys[cache_misses].tolist()
        ]
        return transitions

    def _move(self, key: int) -> int:
        slot = _cache_slot(key)
        if self._keys.item(slot + 1) == key:
            slot += 1
        elif self._keys.item(slot) != key:
            self._keys[slot + 1], self._moves[slot + 1] = (
                self._keys[slot],
                self._moves[slot],
            )
            target, emitted = self._determinise(*divmod(key, 1 << _SYMBOL_BITS))
            self._keys[slot] = key
            self._moves[slot] = target << 32 | (len(self._outputs) if emitted else 0)
            if emitted:
                self._outputs.extend((len(emitted), *emitted))
        return self._moves.item(slot)

    def _determinise(self, state: int, symbol: int) -> tuple[int, TokenIds]:
        """Return the next state and the token prefix common to all candidates after ``symbol``."""
        pending, candidates, final_ids = marshal.loads(self._states[state])
        if symbol == _END:
            return 0, final_ids
        text = pending + bytes([symbol])
        viable = [
            candidate
            for candidate in candidates
            if text[candidate[0] :] in self._prefixes
        ]
        viable.append((len(pending), *final_ids))
        prefix_len = len(final_ids)
        for candidate in viable:
            while candidate[1 : prefix_len + 1] != final_ids[:prefix_len]:
                prefix_len -= 1
        offset = sum(
            [len(self._tokens[token_id]) for token_id in final_ids[:prefix_len]]
        )
        target = self._numbers.get(text[offset:]) or self._add_state(
            text[offset:],
            tuple(
                [
                    (candidate[0] - offset, *candidate[prefix_len + 1 :])
                    for candidate in viable
                ]
            ),
        )
        return target, final_ids[:prefix_len]

    def _add_state(self, pending: bytes, candidates: tuple[Reading, ...]) -> int:
        """Register a state, taking its final output from the only candidate that can end here."""
        for start, *completed_ids in candidates:
            last_token = pending[start:]
            previous_token = self._tokens[completed_ids[-1]] if completed_ids else b""
            if last_token in self.ranks and self._may_follow(
                previous_token, last_token
            ):
                break
        self._states.append(
            marshal.dumps(
                (pending, candidates, (*completed_ids, self.ranks[last_token]))
            )
        )
        return self._numbers.setdefault(pending, len(self._states) - 1)

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        """Check that no merge crosses the tokens' boundary by undoing their merges in reverse."""
        ranks, rank_limit = self.ranks, float("inf")
        while left:
            if ranks.get(left + right, rank_limit) < rank_limit:
                return False
            if len(right) > 1 and (len(left) == 1 or ranks[right] >= ranks[left]):
                # Rank ties go to the leftmost merge, which is the one that crosses the boundary.
                rank_limit = ranks[right] + 1
                right = self._halves_of(right)[0]
            elif len(left) > 1:
                rank_limit = ranks[left]
                left = self._halves_of(left)[1]
            else:
                break
        return True

    def _halves_of(self, token: bytes) -> tuple[bytes, bytes]:
        """Find the pair that merges into ``token`` by applying the earlier merges to its bytes."""
        if token not in self._halves:
            token_rank = self.ranks[token]
            parts = [bytes([byte]) for byte in token]
            while len(parts) > 2:
                pairs = enumerate(zip(parts, parts[1:]))
                rank, pos = min(
                    (self.ranks.get(a + b, token_rank), pos) for pos, (a, b) in pairs
                )
                if rank >= token_rank:
                    raise ValueError(
                        f"Token {token!r} is not a merge of two earlier tokens."
                    )
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self._halves[token] = parts[0], parts[1]
        return self._halves[token]


def _cache_slot(key: int | np.ndarray) -> int | np.ndarray:
    """Return the first of the two adjacent slots in which a key's transition may be cached."""
    return (key * 0x9E3779B1 >> (32 - _TABLE_BITS)) & ((1 << _TABLE_BITS) - 2)


class Utf8Stream:
    """An incremental UTF-8 decoder that buffers incomplete characters.

    Tokens often end in the middle of a character. Invalid bytes become U+FFFD.
    """

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        data = self._held + data
        # The state is the number of continuation bytes still needed. UTF-8 resynchronises at every
        # lead byte, so the state depends only on the last three bytes.
        bytes_needed = start = 0
        for pos in range(max(len(data) - 3, 0), len(data)):
            byte = data[pos]
            if 0x80 <= byte < 0xC0:
                bytes_needed = max(bytes_needed - 1, 0)
            else:
                bytes_needed = (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
                start = pos
        end = start if bytes_needed else len(data)
        self._held = data[end:]
        return data[:end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream. An incomplete character becomes U+FFFD."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
