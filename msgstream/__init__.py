"""msgstream: message-subscription streams and delivery-log analytics on Spark.

The package has five parts:

* ``functions``  - column expressions for message envelopes (lenient UTF-8
  decoding, publish-time conversion, payload digests, strict JSON parsing).
* ``sources``    - the ``msgstream`` / ``msgstreamV1`` data sources that read a
  message table as a subscription (batch or stream) and acknowledge consumed
  rows, plus option validation and the service backend.
* ``operators``  - reusable DataFrame operators over delivery logs (distinct
  deliveries, first acknowledgements, redelivery dropping, sketches, split rule).
* ``plans``      - batch jobs over the traffic tables (latency, backlog, pulls,
  payload profiles, acknowledgement audits).
* ``streaming``  - run helpers (drain, one-shot pull, per-message handler),
  publishing and the structured-streaming jobs built on the source.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions and classes with the tasks that use them, so
# executors need not have it installed (a driver-side checkout is enough).
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
