"""rentlens: Spark analytics over crawled rental-listing tables.

Load raw listing rows, clean them, and compute grouped reports (cheapest and largest
regions and states, property type, bedroom and pet policy counts), data-quality
profiles, approximate sketches and streaming versions of the reports, all as DataFrame
transformations that Spark plans and distributes.
"""

__version__ = "0.1.0"
