"""Cache intermediate results so that fits on the same encoded DataFrame compute them only once."""

from collections.abc import Callable, Hashable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame

from offblock.concurrency import OnceCache

Result = TypeVar("Result")


class SharedInputs:
    """An encoded DataFrame and a thread-safe cache of values derived from it."""

    def __init__(self, encoded: DataFrame, exit_stack: ExitStack):
        self.encoded = encoded
        self._cleanup = exit_stack
        self._derived = OnceCache()

    @property
    def n_rows(self) -> int:
        """The row count, computed on first access."""
        return self._derived.get("n_rows", lambda _: self.encoded.count())

    def held(
        self,
        key: Hashable,
        context_factory: Callable[[], AbstractContextManager[Result]],
    ) -> Result:
        """Return the cached resource for `key`. Its context is entered on first use and exited when sharing ends."""
        return self._derived.get(
            key, lambda _: self._cleanup.enter_context(context_factory())
        )


_active_inputs: dict[DataFrame, SharedInputs] = {}


@contextmanager
def sharing(encoded: DataFrame) -> Iterator[None]:
    """Share derived inputs among all fits on this DataFrame instance for the duration of the context."""
    with ExitStack() as exit_stack:
        _active_inputs[encoded] = SharedInputs(encoded, exit_stack)
        exit_stack.callback(_active_inputs.pop, encoded)
        yield


@contextmanager
def inputs_of(encoded: DataFrame) -> Iterator[SharedInputs]:
    """Yield the shared inputs if `sharing` is active for `encoded`, otherwise new inputs scoped to this context."""
    with ExitStack() as exit_stack:
        yield _active_inputs.get(encoded) or SharedInputs(encoded, exit_stack)
