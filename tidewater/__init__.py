"""tidewater: Spark jobs that load, standardize and quality-control ocean
bottom-temperature data from logger files and acoustic-receiver exports."""

__version__ = "0.1.0"
