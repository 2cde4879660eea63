"""Iteration limits for fits that stop on a convergence tolerance. The limits only prevent infinite loops."""

from collections.abc import Iterator


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches its iteration limit before converging."""

    def __init__(self, fit_name: str, limit: int) -> None:
        super().__init__(
            f"{fit_name} did not converge within {limit} steps; raise the limit or the tolerance"
        )


def iterate_with_limit(fit_name: str, limit: int) -> Iterator[int]:
    """Yield `limit` iteration indices, then raise `NotConvergedError`. Callers must break on convergence."""
    yield from range(limit)
    raise NotConvergedError(fit_name, limit)
