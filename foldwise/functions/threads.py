"""Keep NumPy's BLAS to one thread inside Spark tasks.

Spark already runs one task per core; a multi-threaded BLAS in every task
would oversubscribe the cores many times over.  ``single_threaded_blas`` is
called at the start of each NumPy kernel and is cheap after the first call.
A job with fewer tasks than cores (one model to train) may give each task a
larger budget (``task_threads``) with ``blas_threads``.
"""

from __future__ import annotations

import ctypes
import glob
import os

_setter = None
_current = None


def _find_setter():
    global _setter
    if _setter is not None:
        return _setter
    _setter = False
    try:
        import numpy as np

        base = os.path.dirname(os.path.dirname(np.__file__))
        for path in glob.glob(os.path.join(base, "numpy.libs", "*openblas*")):
            lib = ctypes.CDLL(path)
            for name in ("scipy_openblas_set_num_threads64_", "openblas_set_num_threads64_",
                         "openblas_set_num_threads"):
                if hasattr(lib, name):
                    _setter = getattr(lib, name)
                    return _setter
    except OSError:
        pass
    return _setter


def blas_threads(n: int) -> None:
    """Use ``n`` BLAS threads in this worker (cheap when unchanged)."""
    global _current
    n = max(1, int(n))
    if n == _current:
        return
    setter = _find_setter()
    if setter:
        setter(n)
    _current = n


def single_threaded_blas() -> None:
    blas_threads(1)


def task_threads(spark, tasks: int) -> int:
    """BLAS threads for each of ``tasks`` tasks: the cores that Spark gives a task, or
    all idle cores of the machine in local mode."""
    context = spark.sparkContext
    if context.master.startswith("local"):
        return max(1, context.defaultParallelism // max(1, tasks))
    return int(context.getConf().get("spark.task.cpus", "1"))
