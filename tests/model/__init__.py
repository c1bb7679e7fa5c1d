"""Brute-force reference implementations of the jobs in plain Python, sharing no code with the library.

Each function is named after a job, takes a :class:`tests.model.network.Network` and yields the
job's expected rows as tuples in column order.
"""

import inspect

from tests.model import alarms, counters, inventory, kpis, store

EXPECTED = {
    name: function
    for module in (alarms, counters, inventory, kpis, store)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
