"""omoplift: hospital discharge records and laboratory results loaded into the OMOP Common Data Model on Spark."""

__version__ = "0.1.0"
