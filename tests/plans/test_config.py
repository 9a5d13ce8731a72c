import pytest

from starloom.plans.config import BUNDLED_CONFIG_DIR, load_config
from starloom.sources.generator import TableShape

MINIMAL_CONFIG_TOML = 'dataset = "shop"\nfact = { name = "sales" }\n'


def load_config_from_text(tmp_path, text, suffix="toml"):
    path = tmp_path / f"star.{suffix}"
    path.write_text(text)
    return load_config(path)


@pytest.mark.parametrize(
    "path", sorted(BUNDLED_CONFIG_DIR.glob("*.toml")), ids=lambda path: path.name
)
def test_bundled_configurations_load(path):
    assert load_config(path).semantic_tables


def test_dimension_keys_and_aliases_are_numbered_unless_overridden(tmp_path):
    entries = '[{ name = "manufacturer" }, { name = "shops", foreign_key = "shop", alias = "at" }]'
    config = load_config_from_text(
        tmp_path, f"{MINIMAL_CONFIG_TOML}dimensions = {entries}"
    )
    assert [(dim.foreign_key, dim.alias) for dim in config.dimensions] == [
        ("id_1", "dim_1"),
        ("shop", "at"),
    ]


def test_loads_yaml_config(tmp_path):
    pytest.importorskip("yaml")
    config = load_config_from_text(
        tmp_path, "dataset: shop\nfact: {name: a, generate: {rows: 5}}", "yaml"
    )
    assert config.fact.generate == TableShape(rows=5)


def test_query_file_resolves_relative_to_config_and_overrides_inline_query(tmp_path):
    (tmp_path / "own.sql").write_text("SELECT 1")
    entries = '[{ name = "own", query_file = "own.sql", query = "SELECT 2" }]'
    config = load_config_from_text(
        tmp_path, f"{MINIMAL_CONFIG_TOML}semantic_tables = {entries}"
    )
    assert config.semantic_table("own").query == "SELECT 1"


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('dataset = "shop"', "name"),
        (f'{MINIMAL_CONFIG_TOML}wide_tabel = "wide"', "wide_tabel"),
        (f'{MINIMAL_CONFIG_TOML}wide_table = "Sales"', "more than once"),
        (f'{MINIMAL_CONFIG_TOML}wide_table = "a; DROP"', "must be a letter"),
        (
            MINIMAL_CONFIG_TOML
            + 'dimensions = [{ name = "a", alias = "dim_2" }, { name = "b" }]',
            "aliases",
        ),
        (
            MINIMAL_CONFIG_TOML + 'semantic_tables = [{ name = "a" }]',
            "either group_by or a query",
        ),
        (
            MINIMAL_CONFIG_TOML
            + 'semantic_tables = [{ name = "a", group_by = "code1" }]',
            "must be lists",
        ),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_config_from_text(tmp_path, text)
