FROM rule_hits
