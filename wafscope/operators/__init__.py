"""DataFrame -> DataFrame operators behind the report sections."""
