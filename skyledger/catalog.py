"""Registry of all queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

from collections.abc import Callable
from inspect import isfunction
from types import ModuleType

from skyledger.analytics import queries as analytics
from skyledger.models import queries as models
from skyledger.plans import queries as plans
from skyledger.quality import queries as quality
from skyledger.sources import queries as sources
from skyledger.streaming import queries as streaming


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = collect_public_functions(
    sources, plans, quality, analytics, models, streaming
)
