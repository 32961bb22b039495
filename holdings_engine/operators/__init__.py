"""DataFrame -> DataFrame operators over holdings, the geocode cache and replies."""
