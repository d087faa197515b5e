"""Per-task rate limiting, in which one chat's backoff does not block other chats.

Each chat has a send queue and each bot a token bucket. A single heap orders them by the time their
next call is allowed, and the task sleeps only when nothing is due. Calls to different chats can run
concurrently, so a slow response does not block other chats either.
"""

from __future__ import annotations

import heapq
import math
import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from queue import Empty, SimpleQueue

from feedflow.functions.chat import PERMANENT_ERRORS


class RateLimitError(ConnectionError):
    """The call was rate limited and should be retried, after ``seconds`` if specified."""

    def __init__(self, answer: str, seconds: float | None = None):
        super().__init__(answer)
        self.seconds = seconds


@dataclass(frozen=True)
class Limits:
    """Service rate limits and the sender's retry, buffering and concurrency settings."""

    calls_per_second: float = math.inf
    """Rate per bot across all tasks. Allows bursts of up to one second's worth of calls."""
    chat_pause_seconds: float = 0.0
    attempts: int = 5
    """Maximum attempts for a rate-limited send, including the first."""
    longest_wait_seconds: float = 3600.0
    """Maximum retry delay. A send that requires a longer delay fails instead."""
    waiting_bytes: int = 128 << 20
    """Size of the read-ahead buffer a task uses to find ready sends while others wait."""
    open_calls: int = 1
    """Maximum in-flight calls per task, at most one per chat. Values above 1 use a thread pool."""


class Clock:
    def now(self) -> float:
        return time.monotonic()

    def wait_until(self, deadline: float) -> None:
        if deadline > self.now():
            time.sleep(max(deadline - self.now(), 0))


class VirtualClock(Clock):
    """A clock for replays that advances to the end of each wait instead of sleeping."""

    moment = 0.0

    def now(self) -> float:
        return self.moment

    def wait_until(self, deadline: float) -> None:
        self.moment = max(self.moment, deadline)


@dataclass(slots=True)
class TokenBucket:
    """A bot's rate limit within this task, with a FIFO queue of its ready chats."""

    rate: float
    full_at: float = -math.inf
    due: deque[Chat] = field(default_factory=deque)

    def next_token_at(self) -> float:
        return self.full_at - max(1 - 1 / self.rate, 0)

    def take(self, now: float) -> None:
        self.full_at = max(self.full_at, now) + 1 / self.rate


@dataclass(slots=True)
class Chat:
    bucket: TokenBucket
    sends: deque[tuple[dict, int]] | None = None
    ready_at: float = -math.inf
    calls: int = 0
    refusals: int = 0
    ended_term: int | None = None


class _InFlightCalls:
    """Tracks calls until their results are consumed. Only the calls themselves run in threads."""

    def __init__(self, call: Callable[[dict], str], most: int):
        self.call, self.most, self.count = call, most, 0
        self.pool = None if most == 1 else ThreadPoolExecutor(most)
        self.answers = SimpleQueue()

    def begin(self, chat: Chat) -> None:
        """Submit the call for the first send in a chat's queue."""
        chat.calls += 1
        self.count += 1
        attempt = partial(self.call, chat.sends[0][0] | {"call_no": chat.calls})
        if self.pool is None:
            self.answers.put((chat, attempt))
        else:
            future = self.pool.submit(attempt)
            future.add_done_callback(
                lambda completed: self.answers.put((chat, completed.result))
            )

    def take(self, seconds: float | None) -> tuple[Chat, Callable[[], str]] | None:
        """Return the next chat and a callable that returns its response or raises its error.

        Returns ``None`` if nothing is in flight or no call completes within ``seconds``. At the
        concurrency limit, blocks without a timeout.
        """
        if not self.count:
            return None
        try:
            completed = self.answers.get(
                timeout=None if self.count == self.most else seconds
            )
        except Empty:
            return None
        self.count -= 1
        return completed

    def close(self) -> None:
        if self.pool:
            self.pool.shutdown()


def send_rate_limited(
    sends: Iterator[tuple[Chat, dict, int]],
    call: Callable[[dict], str],
    limits: Limits,
    clock: Clock,
) -> Iterator[tuple[dict, bool, str]]:
    """Process each (chat, send, size in bytes), yielding (send, delivered, response) on completion.

    Order is preserved within each chat, and each send includes ``call_no``, the running count of
    calls to that chat. Sends after a permanent failure in the same ``term`` are skipped.
    """
    with closing(_InFlightCalls(call, limits.open_calls)) as in_flight:
        yield from _serve(sends, in_flight, limits, clock)


def _serve(
    sends: Iterator[tuple[Chat, dict, int]],
    in_flight: _InFlightCalls,
    limits: Limits,
    clock: Clock,
) -> Iterator[tuple[dict, bool, str]]:
    """Run the scheduling loop.

    Invariant: a chat with pending sends is in exactly one of the heap, its bot's ready queue, or
    an in-flight call.
    """
    heap, sequence, buffered_bytes = [], count(), 0

    def schedule(ready_at: float, item: Chat | TokenBucket) -> None:
        heapq.heappush(heap, (max(ready_at, clock.now()), next(sequence), item))

    while True:
        while buffered_bytes < limits.waiting_bytes and (incoming := next(sends, None)):
            chat, send, size = incoming
            if not chat.sends:
                chat.sends = deque()
                schedule(chat.ready_at, chat)
            chat.sends.append((send, size))
            buffered_bytes += size
        if completed := in_flight.take(
            max(heap[0][0] - clock.now(), 0) if heap else None
        ):
            chat, get_response = completed
            if result := _resolve_send_result(chat, get_response, limits, clock):
                send, size = chat.sends.popleft()
                buffered_bytes -= size
                yield send, *result
            if chat.sends:
                schedule(chat.ready_at, chat)
            continue
        if not heap:
            return

        ready_at, _, item = heapq.heappop(heap)
        clock.wait_until(ready_at)
        if isinstance(item, Chat):
            while item.sends and item.sends[0][0]["term"] == item.ended_term:
                buffered_bytes -= item.sends.popleft()[1]
            if item.sends:
                item.bucket.due.append(item)
                if len(item.bucket.due) == 1:
                    schedule(item.bucket.next_token_at(), item.bucket)
            continue

        item.take(clock.now())
        in_flight.begin(item.due.popleft())
        if item.due:
            schedule(item.next_token_at(), item)


def _resolve_send_result(
    chat: Chat, answer: Callable[[], str], limits: Limits, clock: Clock
) -> tuple[bool, str] | None:
    """Update the chat's state and return the result of its first send, or ``None`` to retry."""
    send = chat.sends[0][0]
    delay = limits.chat_pause_seconds
    try:
        result = True, answer()
    except RateLimitError as error:
        chat.refusals += 1
        retry_after = 2.0**chat.refusals if error.seconds is None else error.seconds
        within_max_wait = retry_after <= limits.longest_wait_seconds
        delay = max(delay, retry_after) if within_max_wait else delay
        result = (
            None
            if within_max_wait and chat.refusals < limits.attempts
            else (False, str(error))
        )
    except Exception as error:
        result = False, str(error)
    chat.ready_at = clock.now() + delay
    if result:
        chat.refusals = 0
        if not result[0] and any(
            phrase in result[1] for phrase in PERMANENT_ERRORS.values()
        ):
            chat.ended_term = send["term"]
    return result
