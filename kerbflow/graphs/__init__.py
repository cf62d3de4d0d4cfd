"""Graph analytics over locations: regions, travel times and traffic flow."""
