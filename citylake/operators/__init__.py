"""DataFrame -> DataFrame transformations. No operator collects table data to the driver."""
