"""Who held an address and port at a moment: probes and sessions filed together, counted in one pass over time."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RESOLVED = ("probe_id bigint, public_ip string, port int, at timestamp_ntz, matches bigint, msisdn string, "
            "session_id string")


def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per probe with the sessions of its group that hold its port and moment.

    A row is a probe, or else stands for a number of `sessions`. Groups are rows
    that agree in public_ip and part. They follow one another, and a group's
    sessions come in order of start. No more than a group and a batch are held at
    a time.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        # Rows of the last group may follow in the next batch.
        last = pc.and_(*(pc.is_in(batch[name], value_set=batch[name][-1:]) for name in ("public_ip", "part")))
        done = len(batch) - last.true_count
        if not done and held and any(held[-1][name][-1] != batch[name][0] for name in ("public_ip", "part")):
            yield _resolved(held)
            held = []
        if done:
            yield _resolved([*held, batch.slice(0, done)])
            held = []
        held.append(batch.slice(done))
    if held:
        yield _resolved(held)


def _begins(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return new


def _resolved(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches).combine_chunks()

    def numbers(name: str, of: np.ndarray) -> np.ndarray:
        return pc.fill_null(rows[name].cast(pa.int64()), 0).to_numpy()[of]

    everything = np.arange(len(rows))
    address = rows["public_ip"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    group = np.cumsum(_begins(address, numbers("part", everything)))
    is_session = numbers("sessions", everything) > 0
    held, asked = np.flatnonzero(is_session), np.flatnonzero(~is_session)
    low, high, weight = (numbers(name, held) for name in ("start_port", "end_port", "sessions"))

    # Port blocks by group and first port, and those that hold each probe's port.
    by_block = np.lexsort((high, low, group[held]))
    new = _begins(group[held][by_block], low[by_block], high[by_block])
    block, heads = np.empty(len(held), np.int64), by_block[new]
    block[by_block] = np.cumsum(new) - 1
    base, port = group << 33, numbers("port", asked)
    first = np.searchsorted(np.maximum.accumulate(base[held][heads] + high[heads]), base[asked] + port)
    counts = np.maximum(np.searchsorted(base[held][heads] + low[heads], base[asked] + port, side="right") - first, 0)
    counts[~np.all([rows[name].is_valid().to_numpy()[asked] for name in ("public_ip", "port", "at")], axis=0)] = 0
    probe = np.repeat(np.arange(len(asked)), counts)
    within = np.arange(len(probe)) + np.repeat(first - np.cumsum(counts) + counts, counts)
    holds = high[heads][within] >= port[probe]
    probe, within = probe[holds], within[holds]

    # Each block's starts, probes and ends in order of time; at one moment, starts come first and ends last.
    kinds = [len(held), len(probe), len(held)]
    moment = np.concatenate([numbers("start_time", held), numbers("at", asked)[probe], numbers("end_time", held)])
    events = np.lexsort((np.repeat([0, 1, 2], kinds), moment, np.concatenate([block, within, block])))
    place = np.empty(len(events), np.int64)
    place[events] = np.arange(len(events))
    starts, ends = kinds[0], kinds[0] + kinds[1]
    open_then = np.cumsum(np.concatenate([weight, np.zeros(len(probe), np.int64), -weight])[events])[place[starts:ends]]
    matches = np.zeros(len(asked), np.int64)
    np.add.at(matches, probe, open_then)
    latest = np.full(len(asked), -1)
    np.maximum.at(latest, probe, _latest_open(events[events < ends], place, starts, ends))
    chosen = pa.array(held[latest] if len(held) else latest, mask=latest < 0)
    found = rows.take(pa.array(asked))
    return pa.RecordBatch.from_arrays(
        [*(found[name].combine_chunks() for name in ("probe_id", "public_ip", "port", "at")), pa.array(matches),
         *(rows[name].combine_chunks().take(chosen) for name in ("msisdn", "session_id"))],
        ["probe_id", "public_ip", "port", "at", "matches", "msisdn", "session_id"])


def _latest_open(events: np.ndarray, place: np.ndarray, starts: int, ends: int) -> np.ndarray:
    """For each probe the session that started last among those open, or -1.

    Events below `starts` are starts of sessions, the others probes. A session that has ended is of no use to later
    probes either, so it leaves the pile when a probe meets it on top.
    """
    closes, pile, latest = place[ends:].tolist(), [], [-1] * (ends - starts)
    for event, now in zip(events.tolist(), place[events].tolist()):
        if event < starts:
            pile.append(event)
            continue
        while pile and closes[pile[-1]] < now:
            pile.pop()
        if pile:
            latest[event - starts] = pile[-1]
    return np.array(latest, np.int64)
