"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.plans import (
    baskets,
    customers,
    database,
    imports,
    inventory,
    maintenance,
    predictions,
    products,
    publishing,
    quality,
    sales,
    streams,
    workforce,
    workload,
)

Plan = Callable[..., DataFrame]

_MODULES = (
    workload,
    database,
    imports,
    maintenance,
    publishing,
    quality,
    sales,
    products,
    baskets,
    customers,
    workforce,
    inventory,
    predictions,
    streams,
)


def _is_plan(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and "data_dir" in inspect.signature(member).parameters
    )


PLANS: dict[str, Plan] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if _is_plan(plan)
}

# Read-only plans that do not write to a target.
REPORTS = {
    name: plan
    for name, plan in PLANS.items()
    if "target" not in inspect.signature(plan).parameters
}


def describe_plan(name: str) -> str:
    """Return help text with the docstrings and optional parameters of a plan and its operator."""
    plan = PLANS[name]
    operator_name = name.removeprefix("stream_")
    modules = filter(inspect.ismodule, inspect.getclosurevars(plan).globals.values())
    functions = [
        plan,
        *filter(None, (vars(module).get(operator_name) for module in modules)),
    ]
    defaults = [
        f"{parameter.name}={parameter.default}"
        for function in functions
        for parameter in inspect.signature(function).parameters.values()
        if parameter.default is not parameter.empty
    ]
    parameters = f"Parameters: {', '.join(defaults) or 'none'}"
    return "\n\n".join([*map(inspect.getdoc, functions), parameters])
