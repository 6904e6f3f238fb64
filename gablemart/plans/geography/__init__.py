"""ZIPs and their neighbours, by distance or by shared tracts."""
