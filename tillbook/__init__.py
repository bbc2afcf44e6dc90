"""Order cleaning, currency conversion and revenue reporting on Apache Spark."""

__version__ = "0.1.0"
