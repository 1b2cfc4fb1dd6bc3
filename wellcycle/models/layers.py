"""Forward and backward passes of the value network on one batch of segments, run inside a Spark task.

A batch is a matrix of concatenated segments with one row per time step, plus the segment ``lengths``. A state is a row
holding the hidden states of both heads followed by their cell states. The two heads' LSTM layers are fused into one.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np

from wellcycle.schema import OUTCOMES

# Architecture constants: the batch norm epsilon and the negative slope of the leaky ReLU.
NORM_EPSILON = 1e-3
LEAKY_RELU_SLOPE = 0.3

CHUNK_ROWS = 256
SWEEP_ROWS = 8 * CHUNK_ROWS

# Activations passed between residual blocks, keyed by head, with one row per time step.
TrunkActivations = dict[str, np.ndarray]


def _build_time_major_order(
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return segment indices by descending length, the time-major row order, and the active segment count per step."""
    by_length = np.argsort(-lengths, kind="stable")
    step = np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)
    return (
        by_length,
        np.lexsort((np.repeat(by_length.argsort(), lengths), step)),
        np.bincount(step),
    )


def _stretches(
    batch_sizes: np.ndarray, *arrays: np.ndarray
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For each run of steps with the same batch size, yield that size and (step, segment, ...) views of the arrays."""
    end = 0
    for n, steps in groupby(batch_sizes.tolist()):
        begin, end = end, end + n * len(list(steps))
        yield n, [array[begin:end].reshape(-1, n, *array.shape[1:]) for array in arrays]


def _get_previous_states(
    states: np.ndarray, lengths: np.ndarray, start: np.ndarray
) -> np.ndarray:
    prev_states = np.roll(states, 1, axis=0)
    prev_states[lengths.cumsum() - lengths] = start
    return prev_states


class FusedLayers:
    """The network's weights prepared for computation, with each batch norm folded into the preceding dense layer."""

    def __init__(self, tensors: dict[str, np.ndarray], dtype: type = np.float64):
        self.dtype = dtype
        self.tensors = t = {
            name: values.astype(dtype) for name, values in tensors.items()
        }
        self.spread = {
            name[:-9]: np.sqrt(t[name] + dtype(NORM_EPSILON))
            for name in t
            if name.endswith("/variance")
        }
        self.dense = {
            name[:-7]: (t[name], t[f"{name[:-7]}/bias"])
            for name in t
            if name.endswith("/kernel")
        }
        for layer in self.dense.keys() & self.spread.keys():
            (kernel, bias), scale = (
                self.dense[layer],
                t[f"{layer}/gamma"] / self.spread[layer],
            )
            self.dense[layer] = (
                kernel * scale,
                (bias - t[f"{layer}/mean"]) * scale + t[f"{layer}/beta"],
            )
        self.blocks = {
            head: sorted({n[:-2] for n in self.dense if n.startswith(f"{head}/block")})
            for head in OUTCOMES
        }

        offsets = np.cumsum(
            [0, *(len(t[f"{head}/lstm/recurrent"]) for head in OUTCOMES)]
        )
        self.units = dict(zip(OUTCOMES, map(slice, offsets, offsets[1:])))
        self.width = int(offsets[-1])
        n_inputs = len(t["input/mean"])
        fused = np.zeros((self.width + n_inputs + 1, 4, self.width), dtype)
        for name, view in self._recurrent_parts(fused).items():
            view[...] = t[name].reshape(view.shape)
        fused = fused.reshape(len(fused), -1)
        self.recurrent, self.kernel, self.bias = (
            fused[: self.width],
            fused[self.width : -1],
            fused[-1],
        )
        # sigmoid(a) = tanh(a / 2) / 2 + 1 / 2, so a single tanh call computes all four gates.
        self.half = np.repeat(np.array([0.5, 0.5, 1, 0.5], dtype), self.width)
        self.halved = fused * self.half

    def states(
        self, x: np.ndarray, lengths: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's state before and after its last step."""
        states = self._recur(self._normalise(x), lengths, start)[1]
        last_rows = lengths.cumsum() - 1
        return (
            np.where((lengths > 1)[:, None], states[last_rows - 1], start),
            states[last_rows],
        )

    def predict(
        self, x: np.ndarray, lengths: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Predict gas rate and plunger speed at every step."""
        return self.run(x, lengths, start)[0]

    def run(
        self, x: np.ndarray, lengths: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return the predictions and each segment's final state."""
        predictions = np.empty((len(x), len(OUTCOMES)))
        final_states = np.empty(start.shape, self.dtype)
        segment_ids = np.repeat(np.arange(len(lengths)), lengths)
        last_rows = lengths.cumsum() - 1
        for rows, z, states in self._sweep(x, lengths, start):
            for chunk, column, head in self._slabs(len(z)):
                predictions[rows[chunk], column] = self._tower(
                    head, states[chunk], z[chunk], taped=False
                )[0]
            is_last = rows == last_rows[segment_ids[rows]]
            final_states[segment_ids[rows[is_last]]] = states[is_last]
        return predictions, final_states

    def respond(
        self, x: np.ndarray, start: np.ndarray
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Run one step per row and return each outcome's prediction and its gradient w.r.t. the unscaled inputs."""
        z = self._normalise(x)
        lengths = np.ones(len(x), int)
        results = {}
        gates, states = self._recur(z, lengths, start)
        for head in OUTCOMES:
            prediction, tape = self._tower(head, states, z)
            d_hidden, d_z = self._tower_back(head, tape, np.ones_like(prediction), None)
            d_z = (
                d_z
                + self._recur_back(gates, start, states, lengths, d_hidden, 0 * start)[
                    0
                ]
                @ self.kernel.T
            )
            results[head] = (
                prediction,
                d_z * self.tensors["input/gamma"] / self.spread["input"],
            )
        return results

    def trunks(
        self, x: np.ndarray, lengths: np.ndarray, start: np.ndarray
    ) -> Iterator[TrunkActivations]:
        """Yield the inputs to each head's first residual block, one chunk at a time in time-major order."""
        residual_heads = [head for head in OUTCOMES if self.blocks[head]]
        for _, z, states in self._sweep(x, lengths, start):
            for rows in (
                slice(i, i + CHUNK_ROWS) for i in range(0, len(z), CHUNK_ROWS)
            ):
                inputs = {
                    head: np.hstack([states[rows, self.units[head]], z[rows]])
                    for head in residual_heads
                }
                yield {
                    head: self._apply(f"{head}/dense", values)
                    for head, values in inputs.items()
                }

    def advance(
        self, trunks: TrunkActivations, from_block: int, to_block: int
    ) -> TrunkActivations:
        """Propagate the inputs of ``from_block`` to the inputs of ``to_block``, dropping heads without that block."""
        activations = {
            head: v for head, v in trunks.items() if to_block < len(self.blocks[head])
        }
        for head in activations:
            for block in self.blocks[head][from_block:to_block]:
                activations[head] = activations[head] + self._apply(
                    f"{block}/b", self._apply(f"{block}/a", activations[head])
                )
        return activations

    def entering(self, trunks: TrunkActivations, norm_layers: list[str]) -> np.ndarray:
        """Compute the inputs to the named batch norm layers from their blocks' inputs, concatenated column-wise."""
        norm_inputs = []
        for layer in norm_layers:
            inputs = trunks[layer.partition("/")[0]]
            if layer.endswith("/b"):
                inputs = self._apply(f"{layer[:-2]}/a", inputs)
            norm_inputs.append(
                inputs @ self.tensors[f"{layer}/kernel"] + self.tensors[f"{layer}/bias"]
            )
        return np.hstack(norm_inputs)

    def gradients(
        self,
        x: np.ndarray,
        y: np.ndarray,
        lengths: np.ndarray,
        start: np.ndarray,
        d_end: np.ndarray,
    ) -> tuple[float, dict, np.ndarray]:
        """Return the sum of squared errors over non-zero labels, and its gradients w.r.t. the weights and ``start``.

        ``d_end`` is the gradient of the loss from the same well's later segments w.r.t. each segment's final state.
        """
        t, z = self.tensors, self._normalise(x)
        gates, states = self._recur(z, lengths, start)
        grads = defaultdict(float)
        loss, d_hidden, d_z = self._errors_back(z, states, y, grads)
        for layer in self.dense.keys() & self.spread.keys():
            kernel = f"{layer}/kernel"
            bias = f"{layer}/bias"
            scale = t[f"{layer}/gamma"] / self.spread[layer]
            d_scale = (grads[kernel] * t[kernel]).sum(0) + grads[bias] * (
                t[bias] - t[f"{layer}/mean"]
            )
            grads[f"{layer}/gamma"], grads[f"{layer}/beta"] = (
                d_scale / self.spread[layer],
                grads[bias],
            )
            grads[kernel], grads[bias] = grads[kernel] * scale, grads[bias] * scale

        prev_states = _get_previous_states(states, lengths, start)
        d_gates, d_start = self._recur_back(
            gates, prev_states, states, lengths, d_hidden, d_end
        )
        d_fused = np.vstack(
            [prev_states[:, : self.width].T @ d_gates, z.T @ d_gates, d_gates.sum(0)]
        )
        for name, view in self._recurrent_parts(
            d_fused.reshape(-1, 4, self.width)
        ).items():
            grads[name] = view.reshape(t[name].shape)
        d_z += d_gates @ self.kernel.T
        grads["input/gamma"] = (d_z * (x - t["input/mean"])).sum(0) / self.spread[
            "input"
        ]
        grads["input/beta"] = d_z.sum(0)
        return loss, grads, d_start

    def start_derivatives(
        self,
        x: np.ndarray,
        y: np.ndarray,
        lengths: np.ndarray,
        start: np.ndarray,
        d_end: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient w.r.t. ``start`` as ``gradients`` does, without computing the weight gradients."""
        z = self._normalise(x)
        gates, states = self._recur(z, lengths, start)
        d_hidden = self._errors_back(z, states, y, None)[1]
        return self._recur_back(
            gates,
            _get_previous_states(states, lengths, start),
            states,
            lengths,
            d_hidden,
            d_end,
        )[1]

    def _errors_back(
        self, z: np.ndarray, states: np.ndarray, y: np.ndarray, grads: dict | None
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the sum of squared errors of both heads, and its gradients w.r.t. the hidden states and ``z``."""
        loss = 0.0
        d_hidden = np.zeros((len(z), self.width), self.dtype)
        d_z = np.zeros_like(z)
        for rows, column, head in self._slabs(len(z)):
            prediction, tape = self._tower(head, states[rows], z[rows])
            error = np.where(
                y[rows, column] != 0, prediction - y[rows, column], 0
            ).astype(self.dtype)
            loss += np.square(error, dtype=np.float64).sum()
            d_hidden_chunk, d_z_chunk = self._tower_back(head, tape, 2 * error, grads)
            d_hidden[rows] += d_hidden_chunk
            d_z[rows] += d_z_chunk
        return loss, d_hidden, d_z

    def _recurrent_parts(self, fused: np.ndarray) -> dict[str, np.ndarray]:
        """Return views of each head's LSTM weights in ``fused``, whose rows are hidden units, inputs and the bias."""
        return {
            f"{head}/lstm/{name}": fused[rows, :, units]
            for head, units in self.units.items()
            for name, rows in (
                ("recurrent", units),
                ("kernel", slice(self.width, -1)),
                ("bias", -1),
            )
        }

    def _slabs(self, n: int) -> list[tuple[slice, int, str]]:
        """Split ``n`` rows into (row slice, output column, head) chunks that fit in the CPU cache."""
        return [
            (slice(i, i + CHUNK_ROWS), *head)
            for head in enumerate(OUTCOMES)
            for i in range(0, n, CHUNK_ROWS)
        ]

    def _normalise(self, x: np.ndarray) -> np.ndarray:
        t = self.tensors
        return (x.astype(self.dtype) - t["input/mean"]) * (
            t["input/gamma"] / self.spread["input"]
        ) + t["input/beta"]

    def _recur(
        self, z: np.ndarray, lengths: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the LSTM on all segments at once, returning time-major gates and per-step states in input order."""
        by_length, order, batch_sizes = _build_time_major_order(lengths)
        gates, states = self._steps(z[order], batch_sizes, start[by_length])
        return gates, states[order.argsort()]

    def _sweep(
        self, x: np.ndarray, lengths: np.ndarray, start: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run the LSTM in chunks for forward-only use, yielding row indices, their ``z`` and their output states."""
        by_length, order, batch_sizes = _build_time_major_order(lengths)
        state, end = start[by_length], 0
        for chunk_batch_sizes in np.split(
            batch_sizes, np.flatnonzero(np.diff(batch_sizes.cumsum() // SWEEP_ROWS)) + 1
        ):
            begin, end = end, end + chunk_batch_sizes.sum()
            z = self._normalise(x[order[begin:end]])
            states = self._steps(z, chunk_batch_sizes, state)[1]
            yield order[begin:end], z, states
            state = states[-chunk_batch_sizes[-1] :]

    def _steps(
        self, z: np.ndarray, batch_sizes: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gates and output state of each step, given time-major rows and length-sorted initial states."""
        recurrent = self.halved[: self.width]
        gates = z @ self.halved[self.width : -1]
        gates += self.halved[-1]
        states = np.empty((len(z), 2 * self.width), self.dtype)
        scales = np.tile(self.half, (len(start), 1))
        (hidden, cell), offsets = np.hsplit(start.astype(self.dtype), 2), 1 - scales
        for n, steps in _stretches(
            batch_sizes, gates, *np.hsplit(gates, 4), *np.hsplit(states, 2)
        ):
            hidden = hidden[:n]
            cell = cell[:n]
            scale = scales[:n]
            offset = offsets[:n]
            for (
                g,
                in_gate,
                forget_gate,
                candidate,
                out_gate,
                new_hidden,
                new_cell,
            ) in zip(*steps):
                g += hidden @ recurrent
                np.tanh(g, out=g)
                g *= scale
                g += offset
                cell = np.add(forget_gate * cell, in_gate * candidate, out=new_cell)
                hidden = np.multiply(out_gate, np.tanh(cell), out=new_hidden)
        return gates, states

    def _recur_back(
        self,
        gates: np.ndarray,
        prev_states: np.ndarray,
        states: np.ndarray,
        lengths: np.ndarray,
        d_hidden: np.ndarray,
        d_end: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time from the hidden and final states to the gate pre-activations and initial states."""
        by_length, order, batch_sizes = _build_time_major_order(lengths)
        in_gate, forget_gate, candidate, out_gate = np.hsplit(gates, 4)
        prev_cell = prev_states[order, self.width :]
        tanh_cell = np.tanh(states[order, self.width :])
        cell_partials = [
            candidate * in_gate * (1 - in_gate),
            prev_cell * forget_gate * (1 - forget_gate),
            in_gate * (1 - candidate**2),
        ]
        d_gates = np.stack(
            [*cell_partials, tanh_cell * out_gate * (1 - out_gate)], axis=1
        )
        cell_to_hidden = out_gate * (1 - tanh_cell**2)
        d_hidden = d_hidden[order]
        d_gates_flat = d_gates.reshape(len(gates), -1)
        dh_next, dc_next = np.hsplit(d_end[by_length].astype(self.dtype), 2)
        arrays = (
            d_hidden,
            cell_to_hidden,
            forget_gate,
            d_gates[:, :3],
            d_gates[:, 3],
            d_gates_flat,
        )
        recurrent_t = self.recurrent.T
        for n, steps in reversed(list(_stretches(batch_sizes, *arrays))):
            dh, dc = dh_next[:n], dc_next[:n]
            for (
                dh_step,
                dh_dc,
                forget_step,
                d_cell_gates,
                d_out_gate,
                d_all_gates,
            ) in zip(*(array[::-1] for array in steps)):
                dh = dh_step + dh
                dc = dh * dh_dc + dc
                d_cell_gates *= dc[:, None]
                d_out_gate *= dh
                dh = d_all_gates @ recurrent_t
                dc = dc * forget_step
            dh_next[:n], dc_next[:n] = dh, dc
        return (
            d_gates_flat[order.argsort()],
            np.hstack([dh_next, dc_next])[by_length.argsort()],
        )

    def _apply(self, layer: str, inputs: np.ndarray) -> np.ndarray:
        kernel, bias = self.dense[layer]
        outputs = inputs @ kernel
        outputs += bias
        if layer in self.spread:
            np.maximum(outputs, outputs * LEAKY_RELU_SLOPE, out=outputs)
        return outputs

    def _tower(
        self, head: str, state: np.ndarray, z: np.ndarray, taped: bool = True
    ) -> tuple[np.ndarray, dict]:
        """Run one head's dense layers and return its prediction and the tape for backpropagation.

        Each layer's input and output are recorded only if ``taped``, because they do not fit in the CPU cache.
        """
        tape = {}

        def forward(layer: str, inputs: np.ndarray) -> np.ndarray:
            outputs = self._apply(layer, inputs)
            if taped:
                tape[layer] = inputs, outputs
            return outputs

        v = forward(f"{head}/dense", np.hstack([state[:, self.units[head]], z]))
        for block in self.blocks[head]:
            v = v + forward(f"{block}/b", forward(f"{block}/a", v))
        return forward(f"{head}/out", v)[:, 0], tape

    def _tower_back(
        self, head: str, tape: dict, d_out: np.ndarray, grads: dict | None
    ) -> tuple[np.ndarray, ...]:
        """Return gradients w.r.t. the hidden states and ``z``, accumulating those of the folded layers in ``grads``."""

        def backward(layer: str, grad: np.ndarray) -> np.ndarray:
            inputs, outputs = tape[layer]
            if layer in self.spread:
                grad = grad * np.maximum(outputs > 0, self.dtype(LEAKY_RELU_SLOPE))
            if grads is not None:
                grads[f"{layer}/kernel"] += inputs.T @ grad
                grads[f"{layer}/bias"] += grad.sum(0)
            return grad @ self.dense[layer][0].T

        d_v = backward(f"{head}/out", d_out[:, None])
        for block in reversed(self.blocks[head]):
            d_v += backward(f"{block}/a", backward(f"{block}/b", d_v))
        units = self.units[head]
        d_hidden = np.zeros((len(d_out), self.width), self.dtype)
        d_hidden[:, units], d_z = np.hsplit(
            backward(f"{head}/dense", d_v), [units.stop - units.start]
        )
        return d_hidden, d_z
