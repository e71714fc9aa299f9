"""DataFrame -> DataFrame transformations over trips, stations and events."""
