"""Column functions: strict text-to-type parsing, log times, IPv4 numbers, devices."""
