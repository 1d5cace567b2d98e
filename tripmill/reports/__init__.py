"""Read-only reports. Input trips must have the standardized timestamp columns from ``with_common_names``."""
