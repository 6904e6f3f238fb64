"""Census tract to ZIP mapping, and the effect of the two crosswalks on appraisal data."""
