"""Jobs over a folder of raw tables: star-schema reports and the layered daily run."""
