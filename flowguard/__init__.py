"""flowguard: Spark jobs that measure and harden flow classifiers against adversarial inputs.

The package prepares labelled network-flow tables, scores saved neural models on them,
generates bounded adversarial copies of rows, trains defended models across a cluster,
calibrates alert thresholds and margins, and reports metrics on clean and perturbed data.
Everything is expressed as DataFrame transformations; dense matrix work runs in NumPy
inside Arrow-batched stages.
"""

__version__ = "0.1.0"
